SELECT topic, sensor_id, date_trunc('hour', reading_time) AS hour_start, count(*) AS n_readings,
       avg(measure) AS mean_measure, min(measure) AS min_measure, max(measure) AS max_measure
FROM {{distinct_messages}}
WHERE sensor_id IS NOT NULL AND measure IS NOT NULL AND reading_time IS NOT NULL
GROUP BY ALL
