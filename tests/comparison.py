"""Assertions that compare a DataFrame with a DuckDB query result or with another DataFrame."""

import math

import duckdb
import pyarrow
from pyspark.sql import DataFrame

from crashlens.sources.inputs import SCHEMAS, table_path


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each input table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'; SET enable_progress_bar = false")
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{table_path(data_dir, name)}')"
        )
    return connection


def _sorted_rows(table: pyarrow.Table) -> list[tuple]:
    def to_python_values(column: pyarrow.ChunkedArray) -> list:
        return (
            column.cast(pyarrow.timestamp("us"))
            if pyarrow.types.is_timestamp(column.type)
            else column
        ).to_pylist()

    rows = zip(*map(to_python_values, table.columns), strict=True)
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_same_table(actual: pyarrow.Table, expected: pyarrow.Table) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order."""
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    row_count_message = f"{actual.num_rows} rows, {expected.num_rows} expected"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=False
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row} ({row_count_message})"
    assert actual.num_rows == expected.num_rows, row_count_message


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_matches_sql(
    actual: DataFrame, connection: duckdb.DuckDBPyConnection, statement: str
) -> None:
    assert_same_table(actual.toArrow(), pyarrow.table(connection.sql(statement)))
