SELECT reading_id, topic, sensor_id, hr, measure, usual, median(abs(measure - usual)) OVER same_hour AS mad,
       0.6745 * (measure - usual) / nullif(mad, 0) AS score
FROM (SELECT *, median(measure) OVER (PARTITION BY topic, sensor_id, hr) AS usual FROM {{usable_readings}})
WINDOW same_hour AS (PARTITION BY topic, sensor_id, hr)
QUALIFY count(*) OVER same_hour >= 10 AND mad >= 1e-9 AND abs(score) > 3.5
