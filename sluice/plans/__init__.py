"""Complete jobs. Each ``(spark, base_dir)`` function reads its input tables from
``base_dir`` (one Parquet dataset per table) and returns the job's result; jobs with a sink
write it to a fresh location in the shared folder and return what they read back.

Where a job's result can be stated in SQL, the module keeps that statement beside the job as
a ``*_SQL`` constant, written for DuckDB over the same tables; the tests compare the two.
"""
