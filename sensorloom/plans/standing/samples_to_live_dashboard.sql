SELECT after_wave, topic AS source_topic, date_trunc('hour', site_time) AS hour_start, count(*) AS n_docs,
       count(DISTINCT sensor_id) AS n_sensors, avg(measure) AS mean_measure, min(measure) AS min_measure,
       max(measure) AS max_measure
FROM {{published_readings}}
JOIN (VALUES (1), (2)) AS waves(after_wave) ON after_wave = 2 OR site_time < '2025-07-24 18:30:00'
GROUP BY ALL
