SELECT topic, msg_partition, msg_offset, md5(msg_value) AS body_md5 FROM topic_messages
