(PARTITION BY topic, sensor_id ORDER BY reading_time, reading_id)
