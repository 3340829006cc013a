SELECT topic, msg_partition, msg_offset, site_time::DATE AS dt, hour(site_time)::INTEGER AS hr
FROM {{typed_messages}}
