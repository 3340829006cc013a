SELECT after_wave, topic, reading_time, sensor_id, location, device_type, measure
FROM {{typed_messages}}
JOIN (VALUES (1), (2)) AS waves(after_wave) ON after_wave = 2 OR site_time < '2025-07-24 21:00:00'
WHERE topic IN {{five_topics}} AND site_time >= '2025-07-24 18:00:00' AND site_time < '2025-07-25'
