SELECT topic, sensor_id, reading_time, line_id, location, measure, count(*) OVER reading AS n_lines
FROM {{typed_log_lines}}
WHERE sensor_id IS NOT NULL AND reading_time IS NOT NULL AND measure IS NOT NULL
WINDOW reading AS (PARTITION BY topic, sensor_id, reading_time)
QUALIFY line_id = max(line_id) OVER reading
