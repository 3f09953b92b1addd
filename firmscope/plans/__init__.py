"""Batch jobs and reports.

Functions that take ``(spark, data_dir)`` read their tables from ``NAME.parquet`` in that directory.
Jobs that write output also have a function that takes the inputs and an output path, which the
``(spark, data_dir)`` entry point calls with a scratch directory. Each ``*_sql`` module holds the
DuckDB reference queries that the tests compare the corresponding Spark module against.
"""
