SELECT reading_id, topic, sensor_id, reading_time, measure, count(*) OVER history AS n_history,
       avg(measure) OVER history AS history_mean, stddev_samp(measure) OVER history AS history_sd,
       (measure - history_mean) / nullif(history_sd, 0) AS z_score
FROM {{usable_readings}}
WHERE topic <> 'pressure'
WINDOW history AS (PARTITION BY topic, sensor_id ORDER BY reading_time
                   RANGE BETWEEN INTERVAL 6 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
QUALIFY n_history >= 10 AND min(measure) OVER history < max(measure) OVER history AND abs(z_score) > 4.000001
