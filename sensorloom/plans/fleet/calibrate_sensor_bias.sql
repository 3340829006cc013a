WITH RECURSIVE cells AS (
    SELECT * FROM {{temperature_cells}}
    WHERE location IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY location, hour_start) > 1),
passes AS (
    SELECT 0 AS pass, sensor_id, count(*) AS n_cells, 0::DOUBLE AS bias FROM cells GROUP BY sensor_id
    UNION ALL
    SELECT pass + 1, sensor_id, count(*), sum(value - level) / (count(*) + 1)
    FROM (SELECT *, avg(value - bias) OVER (PARTITION BY location, hour_start) AS level
          FROM passes JOIN cells USING (sensor_id))
    WHERE pass < 10
    GROUP BY pass, sensor_id)
SELECT sensor_id, coalesce(n_cells, 0) AS n_cells, coalesce(bias, 0) AS bias
FROM (SELECT DISTINCT sensor_id FROM {{temperature_cells}})
LEFT JOIN (SELECT * FROM passes WHERE pass = 10) USING (sensor_id)
