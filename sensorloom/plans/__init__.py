"""Ready-to-run jobs, grouped by domain. Each job takes ``(spark, data_dir)`` and returns a DataFrame.

A job applies the library to the tables in ``data_dir``. Any persisted output is written to a new folder under
``spark.checkpoint.dir``; passing the ``folder`` of a previous run resumes that run.
If a job's result can be expressed in SQL, a DuckDB reference query with the same name is stored alongside
it, and the tests compare the two results.
"""
