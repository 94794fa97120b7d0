"""Batch jobs. Each takes a SparkSession and an input data directory and returns a DataFrame.

Jobs that write tables also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules contain equivalent DuckDB queries used in tests.
"""
