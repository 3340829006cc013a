SELECT concat_ws('-', topic, msg_partition, msg_offset) AS doc_id, topic AS source_topic,
       len(list_distinct(list_append(json_keys(doc), 'source_topic')))::INTEGER AS n_fields
FROM {{typed_messages}}
WHERE is_object
