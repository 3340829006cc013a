WITH listed AS (
    SELECT topic, sensor_id, count(*) AS devices, list(location) FILTER (location IS NOT NULL) AS places
    FROM device_sensors GROUP BY ALL)
SELECT topic, sensor_id, coalesce(max(devices), 0) AS n_devices, count(reading_id) AS n_readings,
       count(*) FILTER (NOT list_contains(places, location)) AS n_elsewhere, max(arrival_time) AS last_arrival,
       CASE WHEN n_devices = 0 THEN 'unlisted' WHEN n_readings = 0 THEN 'silent' WHEN n_devices > 1 THEN 'cloned'
            WHEN n_elsewhere > 0 THEN 'misplaced' ELSE 'ok' END AS status
FROM listed FULL JOIN sensor_readings USING (topic, sensor_id)
WHERE sensor_id IS NOT NULL
GROUP BY topic, sensor_id
