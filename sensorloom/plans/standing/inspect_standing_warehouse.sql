SELECT table_name, count(*) FILTER (is_loaded) AS n_rows,
       coalesce(sum(strlen(body)) FILTER (is_loaded), 0)::BIGINT AS payload_bytes,
       max(site_time) FILTER (is_loaded) AS loaded_until,
       count(*) FILTER (NOT is_loaded) AS n_unloaded, max(site_time) AS logged_until
FROM (VALUES ('humidity'), ('pressure'), ('temperature')) AS listed(table_name)
LEFT JOIN (SELECT *, site_time < '2025-07-24 21:00:00' AS is_loaded FROM {{typed_messages}}) ON topic = table_name
GROUP BY table_name
