"""Helpers for comparing a job's result with its DuckDB reference query."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "VARCHAR": "string",
    "DOUBLE[]": "array<double>",
    "STRUCT(x BIGINT, y BIGINT)[]": "array<struct<x:bigint,y:bigint>>",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{pattern}'")
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same schema and rows as the query, ignoring row order."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        dtypes = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, dtypes))
        assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(actual: list, expected: list) -> None:
    actual, expected = (
        sorted(map(_to_nested_tuples, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"


def _to_nested_tuples(value):
    if isinstance(value, dict):
        value = tuple(value.values())
    return (
        tuple(map(_to_nested_tuples, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _is_close(got, wanted) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
