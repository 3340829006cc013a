SELECT topic, sensor_id, reading_time, measure FROM sensor_readings
UNION ALL
SELECT topic, sensor_id, reading_time, measure FROM {{timed_messages}} WHERE topic IN {{five_topics}}
