WITH changes AS (
    SELECT *, measure IS DISTINCT FROM lag(measure) OVER {{sensor_order}} AS changed
    FROM {{usable_readings}} WHERE topic <> 'pressure'),
numbered AS (SELECT *, count(nullif(changed, false)) OVER {{sensor_order}} AS stretch FROM changes)
SELECT min(reading_id) FILTER (changed) AS first_reading_id, topic, sensor_id, min(reading_time) AS started_at,
       max(reading_time) AS ended_at, count(*) AS n_readings, min(measure) AS stuck_value
FROM numbered
GROUP BY topic, sensor_id, stretch
HAVING count(*) >= 20
