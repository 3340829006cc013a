-- Select-list items that type the JSON text `body` by the schema of its `topic`.
CASE WHEN json_valid(body) THEN body END AS doc,
coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
CASE WHEN json_type(doc, '$.timestamp') = 'VARCHAR' THEN doc ->> '$.timestamp' END AS wire_time,
CASE WHEN json_type(doc, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
     THEN (doc ->> '$.timestamp')::DOUBLE END AS epoch_seconds,
CASE WHEN regexp_full_match(wire_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ') AND wire_time >= '0001'
     THEN try_strptime(wire_time, '%Y-%m-%dT%H:%M:%SZ') END AS reading_time,
CASE WHEN json_type(doc, '$.sensor_id') = 'VARCHAR' THEN doc ->> '$.sensor_id' END AS sensor_id,
doc ->> '$.location' AS location,
doc ->> '$.device_type' AS device_type,
CASE WHEN json_type(doc, '$.' || {{measure_field}}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
     THEN (doc ->> ('$.' || {{measure_field}}))::DOUBLE END AS measure
