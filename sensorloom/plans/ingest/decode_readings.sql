SELECT topic, msg_partition, msg_offset, reading_time, event_time_utc, sensor_id, location, device_type, measure
FROM {{timed_messages}}
WHERE topic IN {{five_topics}}
