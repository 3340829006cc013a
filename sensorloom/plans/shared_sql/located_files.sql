(SELECT *, split_part(file_path, '/', 1) AS topic,
        try_cast(left(split_part(file_path, '/', 2), 10) AS DATE) AS dt,
        try_cast(right(split_part(file_path, '/', 2), 2) AS INTEGER) AS hr
 FROM hour_files
 WHERE regexp_full_match(file_path, '[a-z]+/\d{4}-\d\d-\d\d--\d\d/[^/]+')
   AND topic IN {{five_topics}} AND dt IS NOT NULL AND hr < 24)
