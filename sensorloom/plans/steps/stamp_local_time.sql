SELECT sample_id, strftime(site_time, '%Y-%m-%dT%H:%M:%SZ') AS wire_time FROM {{polls}}
