"""Helpers for comparing results regardless of row order, with a tolerance for floating-point sums."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries. Timestamps stay timezone-aware, so they compare across zones."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(map(is_close, actual, expected))
    return actual == expected


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [
        str(v.timestamp() if hasattr(v, "tzinfo") else v) for v in row if _is_exact(v)
    ]
    return exact_values, [f"{value:.9e}" for value in row if isinstance(value, float)]


def _is_exact(value) -> bool:
    return not isinstance(value, float | list)


def assert_same_rows(actual: DataFrame, expected: list[tuple]) -> None:
    actual_rows = sorted(
        (tuple(row.values()) for row in collect_rows(actual)), key=_row_sort_key
    )
    expected_rows = sorted(expected, key=_row_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(actual, [tuple(row.values()) for row in collect_rows(expected)])
