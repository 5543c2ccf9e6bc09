"""Composed jobs.  Each public job is ``job(spark, data_dir, ...) -> DataFrame`` and reads the
named parquet tables of ``data_dir``; optional arguments carry the job's parameters."""
