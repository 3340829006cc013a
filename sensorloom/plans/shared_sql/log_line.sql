strftime(site_time, '%Y-%m-%dT%H:%M:%S.%f') || ' | ' || topic || ' | ' || {{single_line_body}}
