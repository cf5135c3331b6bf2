"""Helpers for comparing Spark results with plain SQL results and expected rows."""

from pathlib import Path

import duckdb
import pytest

from quorate.plain_sql import load_statement

SQL_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "smallint": "SMALLINT",
    "string": "VARCHAR",
    "array<string>": "VARCHAR[]",
    "timestamp_ntz": "TIMESTAMP",
}


def connect(data_dir):
    """Return a DuckDB connection with each Parquet table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def get_file_mtimes(folder, pattern="part-*"):
    """Map each data file under ``folder`` to its modification time."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob(pattern)}


def sort_rows(rows):
    """Return rows as tuples in a deterministic order that handles nulls and floating-point error."""

    def sort_key(row):
        return [
            (value is None, round(value, 6) if isinstance(value, float) else str(value))
            for value in row
        ]

    return sorted((tuple(row) for row in rows), key=sort_key)


def collect_sorted(df, *columns):
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual, expected):
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx = (
                pytest.approx(value, abs=1e-9) if isinstance(value, float) else value
                for value in expected_row
            )
            assert actual_row == tuple(approx)
    assert len(actual) == len(expected)


def assert_rows_match_sql(rows, dtypes, name, data_dir):
    """Assert that column names, types and rows match the result of the SQL statement ``name``."""
    expected = connect(data_dir).sql(load_statement(name))
    actual_schema = [
        (column, SQL_TYPES.get(dtype, dtype.upper())) for column, dtype in dtypes
    ]
    assert actual_schema == list(zip(expected.columns, map(str, expected.types)))
    assert_same_rows(rows, expected.fetchall())


def assert_matches_sql(df, name, data_dir):
    assert_rows_match_sql(df.collect(), df.dtypes, name, data_dir)
