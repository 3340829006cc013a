WITH objects AS (
    SELECT topic, arrival_time, doc, count(*) OVER (PARTITION BY topic) AS total
    FROM {{distinct_messages}} WHERE is_object),
counts AS (
    SELECT topic, member.key AS field_name,
           CASE WHEN member.type = 'VARCHAR' THEN 'string'
                WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(member.type) END AS json_type,
           count(*) AS n_messages, count(*) / any_value(total) AS share,
           min(arrival_time) AS first_seen, max(arrival_time) AS last_seen
    FROM objects, json_each(doc) AS member
    GROUP BY ALL)
SELECT *, count(*) FILTER (json_type <> 'null') OVER (PARTITION BY topic, field_name) > 1 AS mixed_types
FROM counts
