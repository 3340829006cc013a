SELECT topic, msg_partition, msg_offset + 1 AS first_missing, lead(msg_offset) OVER offsets - 1 AS last_missing,
       last_missing - msg_offset AS n_missing, arrival_time AS time_before,
       lead(arrival_time) OVER offsets AS time_after
FROM topic_messages
WINDOW offsets AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY n_missing > 0
