(SELECT *, {{body_fields}}
 FROM (SELECT file_path, topic, dt, hr, generate_subscripts(lines, 1) AS line_no,
              regexp_replace(unnest(lines), '\r$', '') AS body
       FROM (SELECT *, string_split(decode(file_bytes, 'ignore'), chr(10)) AS lines FROM {{located_files}}))
 WHERE regexp_matches(body, '[^\s\v]'))
