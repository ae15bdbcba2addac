"""Helpers for comparing job results with reference SQL output or expected rows."""

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from snapmart.sources.tables import SOURCE_TABLES
from snapmart.statements import statement


def run_sql(sql: str, source_dir: str) -> pa.Table:
    """Run a DuckDB query against the source tables in a directory."""
    with duckdb.connect() as connection:
        for name, _ in SOURCE_TABLES.values():
            path = Path(source_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with timestamps as epoch seconds to avoid time zone differences."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        tuple(
            value.timestamp() if isinstance(value, datetime) else value for value in row
        )
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_statement(
    df: DataFrame, statement_name: str, source_dir: str
) -> None:
    """Assert that the column names, types and rows match the named SQL statement's output."""
    actual = df.toArrow()
    expected = run_sql(statement(statement_name), source_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _row_sort_key(row: tuple) -> list[str]:
    return [
        f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
    ]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return got == wanted
