"""Batch jobs.

Each job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Configurable jobs
accept an optional ``config``. Jobs that write results also accept an ``output`` directory, which
defaults to a new directory under ``spark.checkpoint.dir``.
"""
