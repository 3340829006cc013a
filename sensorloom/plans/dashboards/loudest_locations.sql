SELECT dt, shift, (row_number() OVER (PARTITION BY dt, shift ORDER BY leq DESC, location))::INTEGER AS place_no,
       location, leq, peak, n_readings
FROM (SELECT location, dt, {{shift_of_hr}} AS shift, round(10 * log10(avg(pow(10, measure / 10))), 4) AS leq,
             max(measure) AS peak, count(*) AS n_readings
      FROM (SELECT *, reading_time::DATE AS dt, hour(reading_time) AS hr FROM sensor_readings)
      WHERE topic = 'sound' AND location IS NOT NULL AND dt IS NOT NULL AND measure BETWEEN 0 AND 200
      GROUP BY ALL)
QUALIFY place_no <= 10
