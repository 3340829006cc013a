WITH rooms AS (
    SELECT *, coalesce(nullif(trim(lower(nfc_normalize(location)), ' '), ''), 'unknown') AS room
    FROM sensor_readings WHERE isfinite(measure))
SELECT topic, grain, place, count(*) AS n_readings, count(DISTINCT sensor_id) AS n_sensors,
       avg(measure) AS mean_measure, min(measure) AS min_measure, max(measure) AS max_measure
FROM (SELECT *, unnest(['room', 'site', 'fleet']) AS grain, unnest([room, split_part(room, '/', 1), 'all']) AS place
      FROM rooms)
GROUP BY ALL
