"""Helpers for comparing a DataFrame with expected rows or a DuckDB query result."""

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def rows_of(frame: DataFrame) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps converted to naive UTC."""

    def normalize_value(value):
        if isinstance(value, datetime):
            return value.astimezone(timezone.utc).replace(tzinfo=None)
        return value

    return sort_rows(tuple(map(normalize_value, row)) for row in frame.collect())


def sort_rows(rows) -> list[tuple]:
    """Sort by non-float columns first so floating-point error cannot misalign compared rows."""
    return sorted(
        rows,
        key=lambda row: (repr([v for v in row if type(v) is not float]), repr(row)),
    )


def assert_rows_equal(frame: DataFrame, expected) -> None:
    """Assert that the rows equal ``expected``, ignoring order, with a float tolerance of 1e-12."""

    def values_equal(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
        return left == right

    actual, expected = rows_of(frame), sort_rows(map(tuple, expected))
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected)
        if len(actual_row) != len(expected_row)
        or not all(map(values_equal, actual_row, expected_row))
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:2]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect_duckdb(snapshot_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each Parquet file in the snapshot."""
    conn = duckdb.connect()
    for path in Path(snapshot_dir).glob("*.parquet"):
        conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return conn


def assert_matches_sql(frame: DataFrame, sql: str, snapshot_dir) -> None:
    """Assert that column names, types and rows match the result of ``sql`` on the snapshot."""
    with connect_duckdb(snapshot_dir) as conn:
        result = conn.execute(sql)
        duckdb_dtypes = [(name, str(dtype)) for name, dtype, *_ in result.description]
        expected_dtypes = [
            (name, SPARK_TYPES.get(dtype, dtype.lower()))
            for name, dtype in duckdb_dtypes
        ]
        assert (
            frame.dtypes == expected_dtypes
        ), f"{frame.dtypes} instead of {expected_dtypes}"
        assert_rows_equal(frame, result.fetchall())
