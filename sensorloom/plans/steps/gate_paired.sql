SELECT sample_id, if(was_read, temperature, NULL) AS temperature, if(was_read, humidity, NULL) AS humidity
FROM {{polls}}
