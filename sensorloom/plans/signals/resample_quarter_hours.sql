WITH points AS (
    SELECT topic, sensor_id, reading_time, arg_max(measure, reading_id) AS value FROM {{usable_readings}} GROUP BY ALL),
pairs AS (
    SELECT *, lead(reading_time) OVER sensor AS next_time, lead(value) OVER sensor AS next_value
    FROM points WINDOW sensor AS (PARTITION BY topic, sensor_id ORDER BY reading_time))
SELECT topic, sensor_id, reading_time AS grid_time, value AS measure, 'observed' AS method
FROM points WHERE reading_time = time_bucket(INTERVAL 15 MINUTE, reading_time)
UNION ALL
SELECT topic, sensor_id, tick,
       if(topic = 'pressure', value,
          value + (next_value - value) * epoch(tick - reading_time) / epoch(next_time - reading_time)),
       if(topic = 'pressure', 'held', 'interpolated')
FROM (SELECT *, unnest(range(time_bucket(INTERVAL 15 MINUTE, reading_time), next_time, INTERVAL 15 MINUTE)) AS tick
      FROM pairs WHERE next_time <= reading_time + INTERVAL 1 HOUR)
WHERE tick > reading_time
