WITH flags AS (
    SELECT *, lag(measure, 1, 0) OVER {{sensor_order}} = 0 AS opens,
           lead(reading_time) OVER {{sensor_order}} AS next_time, lead(measure) OVER {{sensor_order}} = 0 AS closes
    FROM {{usable_readings}} WHERE topic = 'pressure' AND measure IN (0, 1)),
alarms AS (SELECT *, count(nullif(opens, false)) OVER {{sensor_order}} AS episode_no FROM flags WHERE measure = 1)
SELECT sensor_id, episode_no, min(location) FILTER (opens) AS location, min(reading_time) AS started_at,
       max(reading_time) AS last_alarm_at, min(next_time) FILTER (closes) AS cleared_at,
       epoch(cleared_at - started_at) AS duration_seconds, count(*) AS n_readings
FROM alarms
GROUP BY sensor_id, episode_no
