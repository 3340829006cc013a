SELECT topic AS "Topic", coalesce(strftime(reading_time, '%Y-%m-%dT%H:%M:%SZ'), '') AS "Reading Time",
       coalesce(sensor_id, '') AS "Sensor Id", coalesce(location, '') AS "Location",
       coalesce(device_type, '') AS "Device Type",
       coalesce(try_cast(measure::VARCHAR AS DECIMAL(38, 2))::VARCHAR, '') AS "Measure"
FROM sensor_readings
