SELECT topic, sensor_id, reading_time, measure, location, arrival_time
FROM {{typed_messages}}
WHERE sensor_id IS NOT NULL AND measure IS NOT NULL AND reading_time <= arrival_time + INTERVAL 1 DAY
QUALIFY row_number() OVER (
    PARTITION BY topic, sensor_id
    ORDER BY reading_time DESC, arrival_time DESC, msg_partition DESC, msg_offset DESC) = 1
