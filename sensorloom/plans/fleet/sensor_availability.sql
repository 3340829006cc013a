WITH arrivals AS (
    SELECT topic, sensor_id, (arrival_time - INTERVAL 5 HOUR)::DATE AS dt,
           hour(arrival_time - INTERVAL 5 HOUR) AS hr, count(*) AS n
    FROM sensor_readings GROUP BY ALL),
pauses AS (
    SELECT *, hr - lag(hr, 1, -1) OVER (PARTITION BY topic, sensor_id, dt ORDER BY hr) - 1 AS pause FROM arrivals),
expected AS (
    SELECT DISTINCT topic, sensor_id, unnest((SELECT list(DISTINCT dt) FROM arrivals)) AS dt
    FROM device_sensors WHERE sensor_id IS NOT NULL)
SELECT topic, sensor_id, dt, coalesce(sum(n), 0)::BIGINT AS n_rows, count(hr)::INTEGER AS hours_heard,
       count(hr) / 24 AS availability,
       coalesce(greatest(max(pause), 23 - max(hr)), 24)::INTEGER AS longest_outage_hours
FROM expected LEFT JOIN pauses USING (topic, sensor_id, dt)
GROUP BY ALL
