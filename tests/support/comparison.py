"""Assertions that compare DataFrames with expected rows or DuckDB query results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "FLOAT": "float",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each snapshot table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
    return connection


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that `df` matches the query's column names, types and rows, ignoring row order."""
    connection = connect_duckdb(data_dir)
    connection.execute(f"CREATE TABLE expected AS {query}")
    expected_schema = connection.sql("DESCRIBE expected").fetchall()
    assert df.dtypes == [
        (name, _SPARK_TYPES[dtype]) for name, dtype, *_ in expected_schema
    ]
    assert_same_rows(df, connection.sql("SELECT * FROM expected").fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        rows_match = len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        )
        assert rows_match, f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_key = repr(
            [None if isinstance(value, float) else value for value in row]
        )
        return non_float_key, [value for value in row if isinstance(value, float)]

    local_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, local_rows), key=sort_key)


def _values_match(value: object, expected: object) -> bool:
    if isinstance(value, float) and isinstance(expected, float):
        both_nan = math.isnan(value) and math.isnan(expected)
        return both_nan or math.isclose(value, expected, rel_tol=1e-9)
    return value == expected
