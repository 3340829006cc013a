WITH changes AS (
    SELECT *, measure >= 30 AS hot
    FROM sensor_readings
    WHERE topic = 'temperature' AND sensor_id IS NOT NULL AND isfinite(measure) AND (measure >= 30 OR measure <= 28)
    QUALIFY hot <> lag(hot, 1, false) OVER (PARTITION BY sensor_id ORDER BY arrival_time, reading_id))
SELECT reading_id, sensor_id,
       count(nullif(hot, false)) OVER (PARTITION BY sensor_id ORDER BY arrival_time, reading_id) AS alert_no,
       if(hot, 'raised', 'cleared') AS transition, arrival_time, measure
FROM changes
