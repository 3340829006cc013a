SELECT topic, msg_partition, msg_offset, arrival_time, md5(msg_value) AS body_md5
FROM topic_messages
WHERE topic IN {{five_topics}}
