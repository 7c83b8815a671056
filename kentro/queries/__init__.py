"""Predefined jobs over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The input tables are declared in ``kentro.sources.tables``. Jobs that write files take an optional
``output`` folder, which defaults to a new path under the shared folder. Each ``*_sql`` module
holds the equivalent DuckDB queries, which the tests use as reference implementations.
"""
