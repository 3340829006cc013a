WITH last_of_minute AS (
    SELECT *, count(*) OVER minute_of_topic AS n
    FROM (SELECT *, date_trunc('minute', reading_time) AS minute_start FROM {{usable_readings}})
    JOIN (SELECT topic, sensor_id, min(device_id) AS device_id FROM device_sensors GROUP BY ALL)
        USING (topic, sensor_id)
    WHERE topic IN {{five_topics}}
    WINDOW minute_of_topic AS (PARTITION BY device_id, topic, minute_start)
    QUALIFY row_number() OVER (minute_of_topic ORDER BY reading_time DESC, reading_id DESC) = 1)
SELECT device_id, minute_start, max(measure) FILTER (topic = 'temperature') AS temperature,
       max(measure) FILTER (topic = 'humidity') AS humidity, max(measure) FILTER (topic = 'pressure') AS gas_status,
       max(measure) FILTER (topic = 'light') AS light, max(measure) FILTER (topic = 'sound') AS sound,
       sum(n)::BIGINT AS n_readings
FROM last_of_minute
GROUP BY ALL
