SELECT topic, site_time::DATE AS dt, hour(site_time)::INTEGER AS hr,
       if(doc IS NULL, '{}', {{single_line_body}}) AS payload
FROM {{typed_messages}}
WHERE topic = 'temperature' AND dt = DATE '2025-07-24'
