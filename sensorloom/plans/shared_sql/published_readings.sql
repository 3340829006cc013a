(SELECT sample_id, device_id, sample_time, site_time, topic, sensor_id, location, device_type,
        strftime(site_time, '%Y-%m-%dT%H:%M:%SZ') AS wire_time, CASE WHEN isfinite(value) THEN value END AS measure
 FROM (SELECT *, unnest(['temperature', 'humidity', 'pressure', 'light', 'sound']) AS topic,
              unnest([temperature, humidity, gas_status, light, sound]) AS value
       FROM {{polls}})
 LEFT JOIN device_sensors USING (device_id, topic)
 WHERE was_read OR topic NOT IN ('temperature', 'humidity'))
