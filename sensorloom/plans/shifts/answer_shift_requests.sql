WITH checked AS (
    SELECT request_id, if(sensor = 'gas', 'pressure', sensor) AS topic, if(turno = 'mañana', 'manana', turno) AS shift,
           CASE WHEN regexp_full_match(fecha, '\d{4}-\d\d-\d\d') AND fecha >= '0001'
                THEN try_cast(fecha AS DATE) END AS dt,
           CASE WHEN coalesce(sensor = '' OR fecha = '' OR turno = '', true) THEN 'missing_parameter'
                WHEN shift NOT IN ('manana', 'tarde', 'noche') THEN 'bad_shift'
                WHEN topic NOT IN {{five_topics}} THEN 'bad_sensor'
                WHEN dt IS NULL THEN 'bad_date' ELSE 'ok' END AS status
    FROM shift_requests),
sizes AS (
    SELECT topic, dt, {{shift_of_hr}} AS shift, count(*) AS lines, count(measure) AS measures
    FROM {{typed_file_lines}} GROUP BY ALL)
SELECT request_id, status, if(status = 'ok', coalesce(lines, 0), NULL) AS n_rows,
       if(status = 'ok', coalesce(measures, 0), NULL) AS n_measures
FROM checked LEFT JOIN sizes USING (topic, dt, shift)
