SELECT topic, sensor_id, count(*) AS n_readings, quantile_cont(delay, 0.5) AS median_delay,
       quantile_cont(delay, 0.95) AS p95_delay, max(delay) AS max_delay,
       CASE WHEN median_delay < -60 THEN 'ahead' WHEN median_delay > 60 THEN 'behind' ELSE 'ok' END AS clock
FROM (SELECT *, (epoch_us(arrival_time - INTERVAL 5 HOUR) - epoch_us(reading_time)) / 1e6 AS delay
      FROM sensor_readings)
WHERE sensor_id IS NOT NULL AND reading_time IS NOT NULL
GROUP BY topic, sensor_id
