(SELECT *, coalesce(isfinite(temperature) AND isfinite(humidity), false) AS was_read,
        (gas_pin = 0)::INTEGER AS gas_status, sample_time - INTERVAL 5 HOUR AS site_time
 FROM device_samples)
