WITH archived AS (
    SELECT * FROM {{typed_file_lines}}
    WHERE topic IN {{logged_topics}} AND sensor_id IS NOT NULL AND wire_time IS NOT NULL),
in_log AS (
    SELECT *, try_cast(left(line_text, 10) AS DATE) AS dt, try_cast(line_text[12:13] AS INTEGER) AS hr
    FROM {{typed_log_lines}}
    WHERE regexp_matches(line_text, '^\d{4}-\d\d-\d\dT\d\d') AND dt IS NOT NULL AND hr < 24
      AND sensor_id IS NOT NULL AND wire_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY topic, sensor_id, wire_time ORDER BY line_id) = 1)
SELECT topic, dt, hr, count(*) FILTER (NOT added) AS n_before, count(*) FILTER (added) AS n_added, count(*) AS n_after
FROM (SELECT topic, dt, hr, false AS added FROM archived
      UNION ALL
      SELECT topic, dt, hr, true FROM in_log ANTI JOIN archived USING (topic, sensor_id, wire_time))
GROUP BY ALL
