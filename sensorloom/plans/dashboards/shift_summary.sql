WITH shifts AS (
    SELECT topic, sensor_id, dt, {{shift_of_hr}} AS shift, count(*) AS n_readings, avg(measure) AS mean_measure,
           stddev_samp(measure) AS sd_measure, min(measure) AS min_measure, max(measure) AS max_measure,
           last(measure ORDER BY reading_time, reading_id) AS last_measure
    FROM {{usable_readings}} GROUP BY ALL)
SELECT *
FROM shifts
LEFT JOIN (SELECT topic, sensor_id, dt + 1 AS dt, shift, mean_measure AS mean_day_before FROM shifts)
    USING (topic, sensor_id, dt, shift)
