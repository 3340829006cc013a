SELECT topic, sensor_id, wire_time, coalesce(archived, 0) AS n_archive, coalesce(in_log, 0) AS n_log,
       CASE WHEN n_archive = 0 THEN 'log_only' WHEN n_log = 0 THEN 'archive_only' ELSE 'count_differs' END AS status
FROM (SELECT topic, sensor_id, wire_time, count(*) AS archived FROM {{typed_file_lines}} GROUP BY ALL)
FULL JOIN (SELECT topic, sensor_id, wire_time, count(*) AS in_log FROM {{typed_log_lines}} GROUP BY ALL)
    USING (topic, sensor_id, wire_time)
WHERE topic IN {{logged_topics}} AND sensor_id IS NOT NULL AND wire_time IS NOT NULL AND n_archive <> n_log
