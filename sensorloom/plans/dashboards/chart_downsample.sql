SELECT reading_id, topic, sensor_id, hour_start, reading_time, measure,
       row_number() OVER (one_hour ORDER BY reading_time, reading_id) = 1 AS is_first,
       row_number() OVER (one_hour ORDER BY reading_time DESC, reading_id DESC) = 1 AS is_last,
       row_number() OVER (one_hour ORDER BY measure, reading_time, reading_id) = 1 AS is_min,
       row_number() OVER (one_hour ORDER BY measure DESC, reading_time, reading_id) = 1 AS is_max
FROM {{usable_readings}}
WINDOW one_hour AS (PARTITION BY topic, sensor_id, hour_start)
QUALIFY is_first OR is_last OR is_min OR is_max
