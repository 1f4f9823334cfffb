"""Helpers for comparing Spark results with expected rows and DuckDB reference queries."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(sql).to_arrow_table()


def table_to_rows(table: DataFrame | pa.Table | list[tuple]) -> list[tuple]:
    if isinstance(table, list):
        return table
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _row_sort_key(row: tuple) -> tuple:
    return [repr(value) for value in row if not isinstance(value, float)], repr(row)


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-300)
    return left == right


def assert_rows_equal(
    actual: DataFrame | pa.Table | list[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a small tolerance."""
    actual_rows = sorted(table_to_rows(actual), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        if len(left) != len(right) or not all(map(_is_close, left, right)):
            raise AssertionError(f"found {left!r:.600}, expected {right!r:.600}")
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the column names, column types and rows match the result of the DuckDB query."""
    actual_table = actual.toArrow()
    expected_table = run_sql(sql, data_dir)
    assert actual_table.column_names == expected_table.column_names
    for left, right in zip(actual_table.schema, expected_table.schema):
        assert left.type.id == right.type.id, f"{left} is not {right}"
    assert_rows_equal(actual_table, table_to_rows(expected_table))
