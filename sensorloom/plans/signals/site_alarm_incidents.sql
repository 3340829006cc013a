WITH alarms AS (
    SELECT reading_id, sensor_id, split_part(location, '/', 1) AS site, reading_time AS began,
           least(lead(reading_time) OVER {{sensor_order}}, reading_time + INTERVAL 1 HOUR) AS ended
    FROM {{usable_readings}} WHERE topic = 'pressure' AND measure IN (0, 1)
    QUALIFY measure = 1 AND location IS NOT NULL AND ended > began),
marked AS (
    SELECT *, began > max(ended) OVER (
               PARTITION BY site ORDER BY began, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS opens,
           (SELECT count(DISTINCT sensor_id) FROM alarms o
            WHERE o.site = a.site AND o.began <= a.began AND a.began < o.ended) AS sounding
    FROM alarms a)
SELECT site, min(began) AS started_at, max(ended) AS ended_at, count(DISTINCT sensor_id) AS n_sensors,
       max(sounding) AS peak_sensors
FROM (SELECT *, count(nullif(opens, false)) OVER (PARTITION BY site ORDER BY began, reading_id) AS incident FROM marked)
GROUP BY site, incident
