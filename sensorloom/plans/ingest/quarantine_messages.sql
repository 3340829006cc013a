SELECT topic, msg_partition, msg_offset,
       CASE WHEN topic NOT IN {{five_topics}} THEN 'unknown_topic'
            WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN encode(body) <> msg_value THEN 'bad_encoding'
            WHEN doc IS NULL THEN 'not_json'
            WHEN NOT is_object THEN 'not_object'
            WHEN coalesce(sensor_id, '') = '' THEN 'no_sensor'
            WHEN reading_time IS NULL THEN 'bad_time'
            WHEN measure IS NULL THEN 'bad_measure' END AS reason,
       coalesce(octet_length(msg_value), 0) AS n_bytes
FROM {{distinct_messages}}
WHERE reason IS NOT NULL
