WITH RECURSIVE passes AS (
    SELECT 0 AS pass, topic, sensor_id, measure FROM {{usable_readings}} WHERE topic <> 'pressure'
    UNION ALL
    SELECT pass + 1, topic, sensor_id, measure
    FROM (SELECT *, abs(measure - avg(measure) OVER sensor) > 3 * stddev_pop(measure) OVER sensor + 0.000001 AS far
          FROM passes WHERE pass < 20 WINDOW sensor AS (PARTITION BY topic, sensor_id))
    QUALIFY bool_or(far) OVER (PARTITION BY topic, sensor_id) AND NOT far)
SELECT topic, sensor_id, max(count(*)) OVER (PARTITION BY topic, sensor_id) AS n_readings, count(*) AS n_kept,
       pass AS n_rounds, avg(measure) AS baseline_mean, stddev_pop(measure) AS baseline_sd
FROM passes
GROUP BY topic, sensor_id, pass
QUALIFY pass = max(pass) OVER (PARTITION BY topic, sensor_id)
