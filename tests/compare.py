"""Compare Spark results with each other and with DuckDB, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def rows_of(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples in a deterministic order. Timestamps are timezone-aware."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(map(tuple, table), key=_row_sort_key)


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, since floats may differ by rounding error."""
    exact = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    floats = [
        (math.inf if math.isnan(value) else value,) if isinstance(value, float) else ()
        for value in row
    ]
    return exact, floats


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected) -> None:
    actual_rows = rows_of(actual)
    expected_rows = rows_of(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    result: DataFrame | pa.Table,
    data_dir: str,
    sql: str,
    ignore_cols: Sequence[str] = (),
) -> None:
    """Assert that column names, types and rows match the DuckDB query, excluding ``ignore_cols`` (e.g. run timestamps)."""
    actual = (
        result.toArrow() if isinstance(result, DataFrame) else result
    ).drop_columns(list(ignore_cols))
    expected = run_sql(data_dir, sql)
    assert _column_types(actual) == _column_types(
        expected
    ), f"found {_column_types(actual)}, expected {_column_types(expected)}"
    assert_same_rows(actual, expected)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]
