SELECT topic, dt, hr, if(dt < '2025-07-24', 'summary', 'raw') AS tier,
       count(*) FILTER (dt >= '2025-07-24') AS raw_rows_left, count(*) AS n_rows, count(value) AS n_measures,
       avg(value) AS mean_measure, min(value) AS min_measure, max(value) AS max_measure
FROM (SELECT topic, arrival_time - INTERVAL 5 HOUR AS site_time, site_time::DATE AS dt,
             hour(site_time)::INTEGER AS hr, if(isfinite(measure), measure, NULL) AS value
      FROM sensor_readings)
GROUP BY topic, dt, hr
