SELECT date_trunc('second', site_time) AS reading_time, sensor_id, location, device_type, measure AS sound_level
FROM {{published_readings}}
WHERE topic = 'sound' AND site_time::DATE = DATE '2025-07-24' AND hour(site_time) >= 18
