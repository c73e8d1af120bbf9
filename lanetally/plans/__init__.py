"""Batch jobs. Each takes a SparkSession and a data directory and returns its result as a DataFrame.

Jobs never modify the data directory. Jobs that read counts accept ``inputs.CountOptions``.
Jobs that write output accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module holds the DuckDB reference queries that the tests use to verify the
corresponding jobs.
"""
