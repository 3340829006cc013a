SELECT a.reading_id, a.location, a.arrival_time, count(s.measure) AS n_sounds, max(s.measure) AS peak_sound
FROM sensor_readings a
LEFT JOIN (SELECT * FROM sensor_readings WHERE topic = 'sound' AND isfinite(measure)) s
    ON s.location = a.location
   AND s.arrival_time BETWEEN a.arrival_time - INTERVAL 60 SECOND AND a.arrival_time + INTERVAL 60 SECOND
WHERE a.topic = 'pressure' AND a.measure = 1 AND a.location IS NOT NULL
GROUP BY ALL
