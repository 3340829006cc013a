SELECT device_id, topic, sample_id, sample_time, measure, sensor_id, location, device_type
FROM {{published_readings}}
