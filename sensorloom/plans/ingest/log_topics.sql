SELECT topic AS log_name, {{log_line}} AS line_text
FROM {{typed_messages}}
WHERE topic IN {{logged_topics}}
