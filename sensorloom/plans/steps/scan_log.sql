SELECT log_name, line_text FROM log_lines WHERE log_name IN {{logged_topics}}
