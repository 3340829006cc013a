WITH marked AS (
    SELECT *, sample_time > lag(sample_time) OVER (PARTITION BY device_id ORDER BY sample_time) + INTERVAL 1 HOUR
              AS opens
    FROM {{distinct_polls}})
SELECT device_id, min(sample_time) AS started_at, max(sample_time) AS ended_at, count(*) AS n_samples,
       count(*) FILTER (NOT was_read) AS n_failed, count(*) FILTER (gas_pin = 0) AS n_alarms
FROM (SELECT *, count(nullif(opens, false)) OVER (PARTITION BY device_id ORDER BY sample_time) AS run FROM marked)
GROUP BY device_id, run
