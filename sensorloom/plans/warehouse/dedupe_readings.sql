SELECT reading_id, topic, sensor_id, reading_time, arrival_time, count(*) OVER copies AS n_copies,
       count(DISTINCT [measure]) OVER (PARTITION BY topic, sensor_id, reading_time, alone) > 1 AS conflicting
FROM (SELECT *, if(sensor_id IS NULL OR reading_time IS NULL, reading_id, NULL) AS alone FROM sensor_readings)
WINDOW copies AS (PARTITION BY topic, sensor_id, reading_time, location, device_type, measure, alone)
QUALIFY row_number() OVER (copies ORDER BY arrival_time, reading_id) = 1
