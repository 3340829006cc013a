SELECT topic, dt, {{shift_of_hr}} AS shift, count(*) AS n_lines, count(measure) AS n_measures,
       avg(measure) AS mean_measure
FROM {{typed_file_lines}}
WHERE left(split_part(file_path, '/', 3), 1) NOT IN ('.', '_')
GROUP BY ALL
