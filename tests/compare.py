"""Assertions that compare a DataFrame with expected rows or a reference SQL query, ignoring row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


def connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``source_dir``."""
    connection = duckdb.connect()
    for table in Path(source_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS FROM '{files}'")
    return connection


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-8) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def assert_rows(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, within floating-point tolerance."""
    actual_rows = sorted(map(tuple, actual.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not all(map(_values_match, left, right))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows of {actual.columns} differ; found, wanted: {mismatches[0]}"
    assert [len(row) for row in actual_rows] == [
        len(row) for row in expected_rows
    ], f"{len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, source_dir: str) -> None:
    """Assert that the DataFrame's columns, types and rows match the result of running ``sql`` on ``source_dir``."""
    with connect(source_dir) as connection:
        expected = connection.sql(sql)
        types = [_SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types]
        assert actual.dtypes == list(zip(expected.columns, types))
        assert_rows(actual, expected.fetchall())
