"""Batch jobs that read from a data directory and produce a result.

Every job is a function `job(spark, data_dir, ...)` that returns a DataFrame. Jobs that also write
tables or files accept `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""
