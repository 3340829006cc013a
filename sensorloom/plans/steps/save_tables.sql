SELECT log_name AS table_name, log_time, topic, payload FROM {{split_log_lines}} WHERE log_name IN {{logged_topics}}
