WITH commits AS (
    SELECT group_name, topic, msg_partition, commit_time, max(next_offset) AS next_offset
    FROM consumer_commits GROUP BY ALL),
ends AS (
    SELECT DISTINCT topic, msg_partition, arrival_time,
           max(msg_offset) OVER (PARTITION BY topic, msg_partition ORDER BY arrival_time) + 1 AS end_offset
    FROM topic_messages)
SELECT c.*, end_offset, greatest(coalesce(end_offset - next_offset, 0), 0) AS offset_lag,
       coalesce(next_offset < lag(next_offset) OVER (
           PARTITION BY group_name, c.topic, c.msg_partition ORDER BY commit_time), false) AS rewound
FROM commits c
ASOF LEFT JOIN ends e ON c.topic = e.topic AND c.msg_partition = e.msg_partition AND c.commit_time >= e.arrival_time
