SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY file_path, line_no) - 1 AS msg_offset,
       file_path, body AS payload
FROM {{typed_file_lines}}
