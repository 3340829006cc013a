SELECT topic AS table_name, site_time::DATE AS dt, count(*) AS n_rows, sum(strlen(body))::BIGINT AS payload_bytes,
       count(measure) AS n_measures, avg(measure) AS mean_measure
FROM (SELECT *, {{body_fields}}
      FROM (SELECT topic, site_time, {{single_line_body}} AS body FROM {{typed_messages}}))
WHERE topic IN {{logged_topics}}
GROUP BY ALL
