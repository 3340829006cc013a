SELECT log_time, topic, payload FROM {{split_log_lines}} WHERE log_name = 'temperature'
