"""Helpers for comparing DataFrames with expected rows and DuckDB query results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from poolbuy.schema import ALL_TABLES

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def connect(export: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``export``."""
    connection = duckdb.connect()
    for table in ALL_TABLES:
        path = Path(export, f"{table.name}.parquet")
        if path.exists():
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table.name} AS SELECT * FROM read_parquet('{pattern}')"
            )
    return connection


def query(export: str, sql: str) -> list[tuple]:
    with connect(export) as connection:
        return connection.execute(sql).fetchall()


def rows(df: DataFrame) -> list[tuple]:
    """Return the rows as tuples. Arrow preserves timezone-naive timestamps, which ``collect`` does not guarantee."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once ``df`` has been collected, this is the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match, including duplicates, in any order. Floats are compared with a tolerance."""
    actual_rows, expected_rows = (
        sorted(
            rows(data) if isinstance(data, DataFrame) else map(tuple, data),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, export: str, sql: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the result of running ``sql`` on ``export``."""
    with connect(export) as connection:
        schema = connection.execute(f"DESCRIBE {sql}").fetchall()
        expected = connection.execute(
            f"SELECT {', '.join(df.columns)} FROM ({sql})"
        ).fetchall()
    assert dict(df.dtypes) == {
        name: _SPARK_TYPES.get(dtype, dtype.lower()) for name, dtype, *_ in schema
    }
    assert_same_rows(df, expected)


def _sort_key(row: tuple) -> list:
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return [
        repr(non_floats),
        [round(value, 6) for value in row if isinstance(value, float)],
    ]


def _values_equal(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
