SELECT sample_id, device_id, sample_time, topic, measure FROM {{published_readings}}
