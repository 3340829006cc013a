(SELECT *, {{body_fields}}
 FROM (SELECT *, coalesce(decode(msg_value, 'ignore'), '') AS body, arrival_time - INTERVAL 5 HOUR AS site_time
       FROM topic_messages))
