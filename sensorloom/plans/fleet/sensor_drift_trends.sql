WITH points AS (
    SELECT topic, sensor_id, dt - DATE '1970-01-01' AS day, hr, avg(measure) AS value
    FROM {{usable_readings}}
    WHERE topic <> 'pressure' AND reading_time BETWEEN arrival_time - INTERVAL 3 DAY AND arrival_time + INTERVAL 3 DAY
    GROUP BY ALL),
centred AS (
    SELECT *, day - avg(day) OVER same_hour AS x, value - avg(value) OVER same_hour AS y
    FROM points WINDOW same_hour AS (PARTITION BY topic, sensor_id, hr)),
fitted AS (
    SELECT *, sum(x * y) OVER sensor / sum(x * x) OVER sensor AS slope
    FROM centred WINDOW sensor AS (PARTITION BY topic, sensor_id))
SELECT topic, sensor_id, count(*) AS n_points, min(slope) AS slope_per_day,
       sqrt(avg(pow(y - slope * x, 2))) AS residual_rms
FROM fitted
GROUP BY ALL
HAVING count(*) >= 48
