WITH places AS (
    SELECT topic, sensor_id, first(location ORDER BY device_id) AS place FROM device_sensors GROUP BY ALL)
SELECT coalesce(place, 'unlisted') AS listed_location, window_start, window_start + INTERVAL 15 MINUTE AS window_end,
       count(*) AS n_readings, count(*) FILTER (measure = 1) AS n_alarms, avg(measure) AS alarm_rate
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, reading_time) - to_minutes(unnest([0, 5, 10])) AS window_start
      FROM sensor_readings WHERE topic = 'pressure' AND reading_time IS NOT NULL AND measure IN (0, 1))
LEFT JOIN places USING (topic, sensor_id)
GROUP BY ALL
HAVING n_alarms > 0
