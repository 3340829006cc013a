WITH RECURSIVE cells AS {{temperature_cells}},
links AS (
    SELECT a.sensor_id, b.sensor_id AS partner
    FROM cells a JOIN cells b USING (location, hour_start)
    WHERE a.sensor_id <> b.sensor_id
    GROUP BY ALL
    HAVING count(*) >= 12 AND avg(abs(a.value - b.value)) < 1.500001),
reached AS (
    SELECT sensor_id, sensor_id AS member FROM cells
    UNION
    SELECT reached.sensor_id, partner FROM reached JOIN links ON member = links.sensor_id)
SELECT sensor_id, min(member) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.sensor_id = reached.sensor_id) AS n_links
FROM reached
GROUP BY sensor_id
