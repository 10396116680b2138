"""Order-insensitive assertions for comparing Spark results with expected rows."""

import math
import os
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from tillwatch.sources.folder import table_path
from tillwatch.sources.schemas import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = table_path(data_dir, table)
        if os.path.exists(path):
            connection.read_parquet(
                f"{path}/*.parquet" if os.path.isdir(path) else path
            ).create_view(table)
    return connection


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the result of a DuckDB query."""
    expected = connect_duckdb(data_dir).execute(sql)
    assert actual.columns == [column[0] for column in expected.description]
    assert_rows(actual, expected.fetchall())


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that two collections contain the same rows in any order. Floats are compared with a tolerance."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual_rows) == len(expected_rows)


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        non_floats = [
            (value is None, value)
            for value in row
            if not isinstance(value, float) and value is not None
        ]
        floats = [
            math.inf if math.isnan(value) else value
            for value in row
            if isinstance(value, float)
        ]
        return [[value is None for value in row], non_floats, floats, repr(row)]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-8) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
