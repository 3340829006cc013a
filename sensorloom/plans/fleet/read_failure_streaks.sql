WITH numbered AS (
    SELECT *,
           count(nullif(was_read, false)) OVER (PARTITION BY device_id ORDER BY sample_time, sample_id) AS reads_before
    FROM {{distinct_polls}}),
streaks AS (
    SELECT device_id, reads_before, count(*) AS size, min(sample_time) AS began
    FROM numbered WHERE NOT was_read GROUP BY ALL),
devices AS (SELECT device_id, count(*) AS n_samples, max(reads_before) AS n_read FROM numbered GROUP BY ALL)
SELECT device_id, n_samples, n_samples - n_read AS n_failed, n_failed / n_samples AS failure_rate,
       count(size) AS n_streaks, coalesce(max(size), 0) AS longest_streak,
       first(began ORDER BY size DESC, began) AS longest_started_at,
       coalesce(max(size) FILTER (reads_before = n_read), 0) AS open_streak
FROM devices LEFT JOIN streaks USING (device_id)
GROUP BY device_id, n_samples, n_read
