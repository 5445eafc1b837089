"""Helpers for comparing Spark results with expected rows or equivalent DuckDB queries."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from depotcast import schemas
from depotcast.queries import get_equivalent_sql

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory database with a view for each input table in `input_dir`."""
    connection = duckdb.connect()
    for table_name in schemas.INPUTS:
        path = Path(input_dir, f"{table_name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table_name} AS SELECT * FROM '{files}'")
    return connection


def fetch_sql_rows(query_name: str, input_dir: str) -> list[tuple]:
    """Run the named SQL query in DuckDB and return its rows."""
    return connect_duckdb(input_dir).execute(get_equivalent_sql(query_name)).fetchall()


def count_written_rows(folder: Path) -> int:
    """Count the rows in all Parquet part files under the folder, including superseded ones."""
    return sum(
        pq.read_metadata(file).num_rows for file in folder.rglob("part-*.parquet")
    )


def _row_sort_key(row: Sequence) -> list:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys + [
        repr(round(value, 6)) for value in row if isinstance(value, float)
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, allowing for floating-point summation error."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_row_sort_key) for side in (rows, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, query_name: str, input_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as the named SQL query."""
    sql_schema = (
        connect_duckdb(input_dir)
        .execute(f"DESCRIBE {get_equivalent_sql(query_name)}")
        .fetchall()
    )
    expected_dtypes = [
        (column, _SPARK_TYPES.get(dtype, dtype.lower()))
        for column, dtype, *_ in sql_schema
    ]
    assert actual.dtypes == expected_dtypes, f"{actual.dtypes} != {expected_dtypes}"
    assert_rows(actual, fetch_sql_rows(query_name, input_dir))
