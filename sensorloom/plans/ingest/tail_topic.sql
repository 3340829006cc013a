SELECT msg_partition, msg_offset, '[humidity] ' || body AS line_text
FROM {{typed_messages}}
WHERE topic = 'humidity'
