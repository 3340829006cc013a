SELECT reading_time, sensor_id, location, device_type, measure AS sound_level
FROM {{typed_file_lines}}
WHERE topic = 'sound' AND dt = DATE '2025-07-24' AND hr >= 18
