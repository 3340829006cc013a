WITH moves AS (
    SELECT *, location IS DISTINCT FROM lag(location) OVER {{sensor_order}} AS moved
    FROM sensor_readings WHERE sensor_id IS NOT NULL AND reading_time IS NOT NULL AND location IS NOT NULL),
numbered AS (SELECT *, count(nullif(moved, false)) OVER {{sensor_order}} AS period_no FROM moves)
SELECT topic, sensor_id, period_no, location, min(reading_time) AS valid_from,
       lead(valid_from) OVER (PARTITION BY topic, sensor_id ORDER BY period_no) AS valid_to,
       valid_to IS NULL AS is_current, count(*) AS n_readings
FROM numbered
GROUP BY topic, sensor_id, period_no, location
