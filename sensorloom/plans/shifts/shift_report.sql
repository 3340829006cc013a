SELECT false AS is_header, if(reading_time IS NULL, '', wire_time) AS time_text, coalesce(sensor_id, '') AS sensor_id,
       coalesce(location, '') AS location, coalesce(device_type, '') AS device_type,
       coalesce(measure::VARCHAR::DECIMAL(38, 2)::VARCHAR, '') AS light_intensity
FROM {{typed_file_lines}}
WHERE topic = 'light' AND dt = DATE '2025-07-24' AND hr >= 18
UNION ALL
SELECT true, 'Timestamp', 'Sensor Id', 'Location', 'Device Type', 'Light Intensity'
