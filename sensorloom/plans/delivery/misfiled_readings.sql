WITH slotted AS (
    SELECT topic, arrival_time - INTERVAL 5 HOUR AS site_time,
           time_bucket(to_hours(if(hour(site_time) < 12, 12, 6)), site_time) AS filed,
           time_bucket(to_hours(if(hour(reading_time) < 12, 12, 6)), reading_time) AS due
    FROM sensor_readings),
filings AS (
    SELECT topic, filed AS slot, count(*) AS n_filed, count(*) FILTER (due = filed) AS n_right,
           count(*) FILTER (due < filed) AS n_from_earlier, count(*) FILTER (due > filed) AS n_from_later,
           count(*) FILTER (due IS NULL) AS n_untimed
    FROM slotted GROUP BY ALL),
misses AS (SELECT topic, due AS slot, count(*) AS n_missed FROM slotted WHERE due <> filed GROUP BY ALL)
SELECT topic, slot::DATE AS dt, {{shift_of_hr}} AS shift, coalesce(COLUMNS('^n_.*'), 0) AS '\0'
FROM (SELECT *, hour(slot) AS hr FROM filings FULL JOIN misses USING (topic, slot))
