SELECT topic, dt, hr, body AS payload FROM {{typed_file_lines}} WHERE dt = DATE '2025-07-24' AND hr >= 18
