SELECT sample_id, gas_pin, gas_status FROM {{polls}}
