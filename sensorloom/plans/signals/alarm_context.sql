WITH timed AS (SELECT * FROM sensor_readings WHERE reading_time IS NOT NULL AND isfinite(measure))
SELECT a.reading_id, a.sensor_id, a.location, a.reading_time,
       arg_max(c.measure, (c.reading_time, c.reading_id)) FILTER (c.topic = 'temperature') AS temperature,
       max(c.reading_time) FILTER (c.topic = 'temperature') AS temperature_time,
       arg_max(c.measure, (c.reading_time, c.reading_id)) FILTER (c.topic = 'humidity') AS humidity,
       max(c.reading_time) FILTER (c.topic = 'humidity') AS humidity_time
FROM timed a
LEFT JOIN timed c
    ON c.location = a.location AND c.reading_time BETWEEN a.reading_time - INTERVAL 1 HOUR AND a.reading_time
WHERE a.topic = 'pressure' AND a.measure = 1
GROUP BY ALL
