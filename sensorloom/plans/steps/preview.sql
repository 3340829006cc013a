SELECT (row_number() OVER (ORDER BY line_id))::INTEGER AS row_no, * FROM log_lines QUALIFY row_no <= 10
