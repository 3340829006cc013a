SELECT file_path, topic, dt, hr, reading_time, sensor_id, location, device_type, measure
FROM {{typed_file_lines}}
