(CASE topic WHEN 'temperature' THEN 'temperature_celsius' WHEN 'humidity' THEN 'humidity_percent'
            WHEN 'pressure' THEN 'gas_status' WHEN 'light' THEN 'light_intensity'
            WHEN 'sound' THEN 'sound_level' END)
