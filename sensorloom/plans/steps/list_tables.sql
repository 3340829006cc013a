SELECT table_name, count(line_id) AS n_rows
FROM (VALUES ('humidity'), ('pressure'), ('temperature')) AS listed(table_name)
LEFT JOIN log_lines ON log_name = table_name
GROUP BY table_name
