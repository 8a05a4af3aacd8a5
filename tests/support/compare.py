"""Helpers for comparing DataFrames with expected rows and DuckDB query results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER"}


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected


def assert_rows(
    result: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    ordered: bool = False,
) -> None:
    """Assert that the rows match, including duplicates. Floats are compared with a tolerance, other values exactly."""
    actual = collect_rows(result) if isinstance(result, DataFrame) else list(result)
    expected = [tuple(row) for row in expected]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not ordered:
        float_indices = {
            index
            for row in actual
            for index, value in enumerate(row)
            if isinstance(value, float)
        }

        def sort_key(row: tuple) -> list:
            column_order = sorted(range(len(row)), key=float_indices.__contains__)
            return [(row[index] is not None, row[index]) for index in column_order]

        actual, expected = sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        conn.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
        )
    return conn


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).execute(sql).fetchall()


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, ordered: bool = False
) -> None:
    """Assert that ``df`` has the same column names, types and rows as the result of ``sql`` in DuckDB."""
    expected_schema = [
        (name, dtype) for name, dtype, *_ in run_sql(data_dir, f"DESCRIBE {sql}")
    ]
    assert [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ] == expected_schema
    assert_rows(df, run_sql(data_dir, sql), ordered)
