"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

from collections.abc import Iterable
from functools import cache
from math import isclose
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


@cache
def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
        )
    return connection


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its rows."""
    return _connect_duckdb(data_dir).cursor().sql(sql).fetchall()


def get_query_columns(data_dir: str, sql: str) -> list[str]:
    """Return the output column names of a query."""
    return _connect_duckdb(data_dir).sql(sql).columns


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def collect_sorted_rows(result: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(map(tuple, rows), key=_sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, counting duplicates and allowing a float tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the DuckDB query result."""
    assert result_df.columns == get_query_columns(data_dir, sql)
    assert_rows_equal(result_df, query_duckdb(data_dir, sql))
