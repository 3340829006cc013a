WITH cells AS (
    SELECT topic, date_trunc('hour', reading_time) AS hour_start,
           least(greatest(floor(measure / width), -100), 100)::INTEGER AS band, count(*) AS n_readings
    FROM sensor_readings
    JOIN (VALUES ('temperature', 2), ('humidity', 5), ('pressure', 1), ('light', 50), ('sound', 5))
        AS widths(topic, width) USING (topic)
    WHERE reading_time IS NOT NULL AND isfinite(measure)
    GROUP BY ALL)
SELECT *, n_readings / sum(n_readings) OVER one_hour AS share,
       sum(n_readings) OVER (one_hour ORDER BY band) / sum(n_readings) OVER one_hour AS cumulative_share
FROM cells
WINDOW one_hour AS (PARTITION BY topic, hour_start)
