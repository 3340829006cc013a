SELECT topic, msg_partition, msg_offset, wire_time, epoch_seconds, reading_time, event_time_utc
FROM {{timed_messages}}
