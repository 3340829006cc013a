SELECT device_id, site_time::DATE AS dt, count(*) AS n_samples, avg(dew) AS mean_dew_point,
       max(dew) AS max_dew_point, count(*) FILTER (temperature - dew < 3) AS n_at_risk
FROM (SELECT *, ln(humidity / 100) + 17.62 * temperature / (243.12 + temperature) AS g,
             243.12 * g / (17.62 - g) AS dew
      FROM {{distinct_polls}}
      WHERE temperature BETWEEN -45 AND 60 AND humidity > 0 AND humidity <= 100)
GROUP BY ALL
