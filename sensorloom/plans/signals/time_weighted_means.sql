WITH holds AS (
    SELECT *, least(lead(reading_time) OVER {{sensor_order}}, reading_time + INTERVAL 1 HOUR) AS ended,
           (dt + 1)::TIMESTAMP AS midnight
    FROM {{usable_readings}})
SELECT topic, sensor_id, dt, sum(held) AS covered_seconds, sum(held * measure) / sum(held) AS weighted_mean
FROM (SELECT topic, sensor_id, dt, measure, epoch(least(ended, midnight) - reading_time) AS held FROM holds
      UNION ALL
      SELECT topic, sensor_id, dt + 1, measure, epoch(ended - midnight) FROM holds)
WHERE held > 0
GROUP BY ALL
