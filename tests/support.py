"""Helpers for comparing query results with each other and with DuckDB reference results."""

from __future__ import annotations

import json
import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from clickmill.statements import load_statement


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
    return connection


def rows_of(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, sorted by value with nulls first."""
    return _to_sorted_rows(df.toArrow())


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    # Sort by floating-point columns last, since their values can differ by rounding error.
    sort_columns = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.field(i).type),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_columns]
    )


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order."""
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"got {actual.num_rows} rows, expected {expected.num_rows}"


def assert_matches_statement(df: DataFrame, statement_name: str, data_dir: str) -> None:
    """Assert that ``df`` matches the result of running the named SQL statement in DuckDB over ``data_dir``."""
    with connect(data_dir) as connection:
        assert_same_table(
            df.toArrow(),
            connection.sql(load_statement(statement_name)).to_arrow_table(),
        )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def parse_json_object(text: str | None) -> dict | None:
    """Parse ``text`` as a JSON object, returning None if it is invalid or not an object."""
    try:
        value = json.loads(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None
