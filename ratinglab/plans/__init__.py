"""Predefined jobs that run against a data directory.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that save tables also take ``out_dir``, which defaults
to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent DuckDB reference queries,
written for clarity rather than scale; the tests compare the two.
"""
