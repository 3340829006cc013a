SELECT topic, msg_partition, msg_offset, doc IS NOT NULL AS is_valid, coalesce(doc, '{}') AS payload,
       if(doc IS NULL, body, NULL) AS damaged_text
FROM {{typed_messages}}
