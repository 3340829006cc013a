SELECT reading_id, topic, sensor_id, reading_time,
       max(reading_time) FILTER (reading_time <= arrival_time + INTERVAL 1 DAY) OVER earlier AS high_mark,
       epoch(high_mark - reading_time) AS seconds_behind
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND reading_time IS NOT NULL
WINDOW earlier AS (PARTITION BY topic, sensor_id ORDER BY arrival_time, reading_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY seconds_behind > 600
