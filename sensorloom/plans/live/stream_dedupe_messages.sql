SELECT topic, msg_partition, msg_offset, arrival_time, coalesce(octet_length(msg_value), 0) AS n_bytes
FROM (SELECT DISTINCT * FROM topic_messages)
QUALIFY coalesce(arrival_time - INTERVAL 1 HOUR > lag(arrival_time) OVER (
    PARTITION BY topic, msg_value ORDER BY arrival_time, msg_partition, msg_offset), true)
