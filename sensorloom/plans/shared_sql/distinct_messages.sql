(SELECT DISTINCT ON (topic, msg_partition, msg_offset) * FROM {{typed_messages}})
