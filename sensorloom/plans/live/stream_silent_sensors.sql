SELECT topic, sensor_id, arrival_time AS last_heard,
       lead(arrival_time) OVER (PARTITION BY topic, sensor_id ORDER BY arrival_time) AS resumed_at,
       epoch(coalesce(resumed_at, max(arrival_time) OVER ()) - arrival_time) AS silent_seconds
FROM sensor_readings
QUALIFY sensor_id IS NOT NULL AND silent_seconds > 3600
