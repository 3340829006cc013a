SELECT topic, msg_partition, msg_offset, body AS payload FROM {{typed_messages}}
