WITH measures AS (
    SELECT sample_id, device_id, unnest(['gas', 'humidity', 'light', 'sound', 'temperature']) AS name,
           unnest([gas_status, if(was_read, humidity, NULL), light, sound, if(was_read, temperature, NULL)]) AS value
    FROM {{distinct_polls}}),
pairs AS (
    SELECT device_id, a.name AS measure_a, b.name AS measure_b, isfinite(a.value) AND isfinite(b.value) AS present,
           if(present, a.value, NULL) AS x, if(present, b.value, NULL) AS y
    FROM measures a JOIN measures b USING (sample_id, device_id)
    WHERE a.name < b.name)
SELECT device_id, measure_a, measure_b, count(x) AS n_pairs,
       CASE WHEN count(x) >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
FROM pairs
GROUP BY ALL
