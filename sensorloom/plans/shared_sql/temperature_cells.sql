(SELECT sensor_id, location, hour_start, avg(measure) AS value
 FROM {{usable_readings}} WHERE topic = 'temperature' GROUP BY ALL)
