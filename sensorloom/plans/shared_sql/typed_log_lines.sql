(SELECT *, {{body_fields}}
 FROM (SELECT line_id, line_text, log_name AS topic, payload AS body FROM {{split_log_lines}})
 WHERE topic IN {{logged_topics}})
