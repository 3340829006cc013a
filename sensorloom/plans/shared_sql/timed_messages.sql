(SELECT * REPLACE (event_time_utc - INTERVAL 5 HOUR AS reading_time)
 FROM (SELECT *, CASE WHEN epoch_seconds BETWEEN 0 AND 4e9 THEN epoch_ms(round(epoch_seconds * 1000)::BIGINT)
                      ELSE reading_time + INTERVAL 5 HOUR END AS event_time_utc
       FROM {{typed_messages}}))
