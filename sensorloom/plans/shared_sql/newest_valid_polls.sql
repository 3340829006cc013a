SELECT device_id, sample_id, sample_time, temperature, humidity, gas_status, light, sound
FROM {{polls}}
WHERE was_read
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY sample_time DESC, sample_id DESC) = 1
