SELECT topic, count(*) AS n_rows, count(DISTINCT id) AS n_messages,
       count(*) FILTER (topic IN {{five_topics}}) AS n_archived,
       count(*) FILTER (topic IN {{logged_topics}}) AS n_logged,
       count(DISTINCT id) FILTER (topic IN {{five_topics}} AND is_object) AS n_indexed,
       count(DISTINCT id) FILTER (topic IN {{five_topics}} AND NOT is_object) AS n_rejected
FROM (SELECT *, [msg_partition, msg_offset] AS id FROM {{typed_messages}})
GROUP BY topic
