"""Batch jobs and reports, with one package per domain.

In each package, ``queries`` holds entry points of the form ``(spark, data_dir) -> DataFrame`` and
``sql`` holds equivalent DuckDB queries for the tests. The other modules operate on DataFrames.
"""
