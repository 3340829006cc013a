SELECT topic, (row_number() OVER (PARTITION BY topic ORDER BY reading_time DESC, reading_id DESC))::INTEGER AS hit_no,
       reading_id, sensor_id, location, reading_time, count(*) OVER (PARTITION BY topic) AS total_hits
FROM sensor_readings
WHERE reading_time >= '2025-07-23' AND reading_time < '2025-07-26'
  AND list_contains(regexp_split_to_array(lower(nfc_normalize(location)), '[^\p{L}\p{Nd}]+'), 'almacén')
QUALIFY hit_no <= 100
