WITH reports AS (
    SELECT topic, sensor_id, arg_max(location, (arrival_time, reading_id)) AS new_location,
           arg_max(device_type, (arrival_time, reading_id)) AS new_type
    FROM sensor_readings WHERE sensor_id IS NOT NULL GROUP BY ALL)
SELECT device_id, topic, sensor_id, coalesce(new_location, d.location) AS location,
       coalesce(new_type, d.device_type) AS device_type,
       CASE WHEN device_id IS NULL THEN 'inserted'
            WHEN coalesce(new_location, d.location) IS DISTINCT FROM d.location
              OR coalesce(new_type, d.device_type) IS DISTINCT FROM d.device_type THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM device_sensors d FULL JOIN reports USING (topic, sensor_id)
