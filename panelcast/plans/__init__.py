"""Batch jobs.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also take a
``warehouse_dir``; if omitted, they write to a new directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module holds the DuckDB reference queries used to test the matching job module.
"""
