SELECT topic, site_time::DATE AS dt, hour(site_time)::INTEGER AS hr, msg_partition, msg_offset, arrival_time,
       doc IS NOT NULL AS is_valid, coalesce(doc, '{}') AS payload
FROM {{typed_messages}}
WHERE topic IN {{five_topics}}
