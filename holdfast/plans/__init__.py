"""Predefined jobs that run on a directory of customer tables.

Every job is a function ``(spark, data_dir) -> DataFrame``. Jobs that also write tables or models
accept an ``output`` directory, which defaults to a scratch directory that lasts for the lifetime
of the application. Where possible, a sibling ``*_sql`` module provides an equivalent DuckDB query
that the tests use to validate the job's output.
"""
