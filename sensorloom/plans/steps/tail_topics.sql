SELECT msg_partition, msg_offset, '[' || topic || '] ' || body AS line_text
FROM {{typed_messages}}
WHERE topic IN {{five_topics}}
