SELECT origin, reading_time, sensor_id, location, device_type, measure AS humidity_percent
FROM (SELECT 'archive' AS origin, * FROM {{typed_file_lines}}
      UNION ALL BY NAME SELECT 'log' AS origin, * FROM {{typed_log_lines}} WHERE body IS NOT NULL
      UNION ALL BY NAME SELECT 'topic' AS origin, * FROM {{typed_messages}})
WHERE topic = 'humidity'
