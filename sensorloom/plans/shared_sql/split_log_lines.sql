(SELECT line_id, log_name, line_text, parts[1] AS log_time, parts[2] AS topic,
        CASE WHEN len(parts) > 2 THEN array_to_string(parts[3:], ' | ') END AS payload
 FROM (SELECT *, string_split(line_text, ' | ') AS parts FROM log_lines))
