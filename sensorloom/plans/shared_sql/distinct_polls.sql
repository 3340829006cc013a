(SELECT DISTINCT ON (sample_id) * FROM {{polls}})
