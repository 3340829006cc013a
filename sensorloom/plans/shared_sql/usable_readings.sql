(SELECT *, reading_time::DATE AS dt, hour(reading_time)::INTEGER AS hr, date_trunc('hour', reading_time) AS hour_start
 FROM sensor_readings
 WHERE sensor_id IS NOT NULL AND reading_time IS NOT NULL AND isfinite(measure))
