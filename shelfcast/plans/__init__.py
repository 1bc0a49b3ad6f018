"""Batch jobs. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Jobs that write tables also take ``output_dir``, which defaults to a new scratch directory. The
``*_sql`` modules hold equivalent DuckDB queries that the tests use as reference implementations.
"""
