"""Compare Spark and DuckDB results by schema and rows, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from shelfledger.plain_sql import prepend_typed_input_ctes

SOURCE_TABLES = (
    "goods",
    "stock_moves",
    "tenders",
    "students",
    "offers",
    "landing_files",
)

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each source table in `data_dir`."""
    connection = duckdb.connect()
    for name in SOURCE_TABLES:
        connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
            name
        )
    return connection


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a query against the source tables and their typed CTEs, and return the sorted rows."""
    with connect(data_dir) as connection:
        return sort_rows(connection.sql(prepend_typed_input_ctes(sql)).fetchall())


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples."""
    return sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(actual: list[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the already sorted `actual` rows equal `expected`, with a small relative tolerance for doubles."""
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, but {len(expected)} expected"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same schema and rows as the DuckDB query over the same tables."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        duckdb_types = (str(dtype).lower() for dtype in expected.types)
        expected_dtypes = [
            (name, _SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(expected.columns, duckdb_types)
        ]
        assert (
            actual_df.dtypes == expected_dtypes
        ), f"{actual_df.dtypes} != {expected_dtypes}"
        assert_same_rows(collect_sorted(actual_df), expected.fetchall())


def _values_match(actual, expected) -> bool:
    both_doubles = isinstance(actual, float) and isinstance(expected, float)
    return (
        math.isclose(actual, expected, rel_tol=1e-12)
        if both_doubles
        else actual == expected
    )
