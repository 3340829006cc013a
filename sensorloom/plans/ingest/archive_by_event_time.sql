SELECT topic, msg_partition, msg_offset, filed::DATE AS dt, hour(filed)::INTEGER AS hr, {{shift_of_hr}} AS shift,
       if(reading_time IS NULL, 'arrival', 'event') AS time_basis,
       date_trunc('hour', filed) <> date_trunc('hour', site_time) AS moved
FROM (SELECT *, coalesce(reading_time, site_time) AS filed FROM {{typed_messages}})
WHERE topic IN {{five_topics}}
