SELECT topic, sensor_id, hour_start, count(*) AS n_readings, avg(measure) AS mean_measure,
       min(measure) AS min_measure, max(measure) AS max_measure, min(load_no) AS first_load, max(load_no) AS last_load
FROM (SELECT *, CASE WHEN arrival_time < '2025-07-24' THEN 1 WHEN arrival_time < '2025-07-26' THEN 2
                     ELSE 3 END AS load_no
      FROM {{usable_readings}})
GROUP BY ALL
