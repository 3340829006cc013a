WITH positions AS (
    SELECT * FROM consumer_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_name, topic, msg_partition ORDER BY commit_time DESC, next_offset DESC) = 1)
SELECT DISTINCT group_name, topic, msg_partition, msg_offset, arrival_time,
       coalesce(octet_length(msg_value), 0) AS n_bytes
FROM (SELECT DISTINCT group_name, topic FROM consumer_commits)
JOIN topic_messages USING (topic)
LEFT JOIN positions USING (group_name, topic, msg_partition)
WHERE coalesce(msg_offset >= next_offset, group_name <> 'archive-writer')
