"""Helpers for inspecting Spark results and query plans, and for comparing results against DuckDB."""

import io
import math
import re
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

DUCKDB_TYPES = {"string": "varchar", "int": "integer", "timestamp_ntz": "timestamp"}


def connect(folder: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB database with a view for each table in the folder."""
    connection = duckdb.connect()
    for table_path in Path(folder).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'")
    return connection


def _sort_key(row: tuple) -> list:
    """Return a key that sorts by non-float values first, so rounding errors cannot change which rows are compared."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return [
        exact_values,
        [f"{value + 0.0:.5g}" if isinstance(value, float) else "" for value in row],
    ]


def _values_equal(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-12, abs_tol=tolerance)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order. Either may be a DataFrame."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        equal = len(row) == len(expected_row) and all(
            _values_equal(*pair, tolerance) for pair in zip(row, expected_row)
        )
        assert (
            equal
        ), f"{row} != {expected_row} ({len(actual)} rows, {len(expected)} expected)"
    assert len(actual) == len(expected), f"{len(actual)} rows, {len(expected)} expected"


def assert_matches_sql(
    result: DataFrame, sql: str, folder: Path | str, tolerance: float = 1e-9
) -> None:
    """Assert that the result has the same column names, types and rows as the SQL query run in DuckDB."""
    with connect(folder) as connection:
        expected = connection.sql(sql)
        columns = [
            (name, str(dtype).lower())
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert [
            (name, DUCKDB_TYPES.get(dtype, dtype)) for name, dtype in result.dtypes
        ] == columns, columns
        assert_same_rows(result, expected.fetchall(), tolerance)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan with expression IDs removed."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return re.sub(r"#\d+L?", "", output.getvalue())
