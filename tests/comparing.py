"""Helpers for comparing Spark results with expected rows, ignoring row order."""

import math
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from smeltline.sources.datasets import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection in UTC, with a view per dataset."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples with timezone-aware timestamps."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_key(row: tuple) -> tuple:
    """Sort on non-float values first, so floating-point error cannot reorder rows."""
    exact_values = [
        str(value.timestamp() if isinstance(value, datetime) else value)
        + type(value).__name__
        for value in (0.0 if isinstance(value, float) else value for value in row)
    ]
    floats = [
        (math.isnan(v), 0 if math.isnan(v) else v) for v in row if isinstance(v, float)
    ]
    return exact_values, floats


def _same(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_same, got, want)
        ), f"{got} is not {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, excluded_columns: Sequence[str] = ()
) -> None:
    """Assert that columns and rows match the SQL result. Excluded columns need only be non-null."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        actual = df.drop(*excluded_columns)
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())
    for name in excluded_columns:
        assert df.filter(df[name].isNull()).isEmpty()


def parametrize_queries(*cases: tuple) -> Callable:
    """Parametrize a test by query, reference SQL and excluded columns, such as load timestamps."""
    parameters = [
        pytest.param(query, sql, rest, id=query.__name__) for query, sql, *rest in cases
    ]
    return pytest.mark.parametrize(("query", "sql", "open_columns"), parameters)
