SELECT line_id, log_name, log_time, topic, payload FROM {{split_log_lines}}
