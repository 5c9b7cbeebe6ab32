"""Helpers for comparing query results regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def collect_sorted_rows(result, *columns):
    """Collect a DataFrame or Arrow table as sorted tuples, with nulls first and timestamps in UTC."""
    result = result.select(list(columns)) if columns else result
    table = result if isinstance(result, pa.Table) else result.toArrow()
    values = (
        column.cast(_normalize_type(column.type)).to_pylist()
        for column in table.columns
    )
    return sort_rows(zip(*values, strict=True))


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(statement, data_dir):
    """Run a SQL statement in DuckDB, with each table in the data directory registered as a view."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return pa.table(connection.sql(statement))


def assert_matches_sql(result_df, statement, data_dir):
    """Assert that column names, types and rows match the SQL result, within floating-point tolerance."""
    actual = result_df.toArrow()
    expected = run_sql(statement, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert all(map(_values_match, row, expected_row)), f"{row} != {expected_row}"


def _get_column_types(table):
    return [(column.name, _normalize_type(column.type)) for column in table.schema]


def _normalize_type(data_type):
    if pa.types.is_timestamp(data_type):
        return pa.timestamp("us", "UTC")
    if pa.types.is_list(data_type):
        return pa.list_(_normalize_type(data_type.value_type))
    return (
        pa.string()
        if "string" in str(data_type) and not pa.types.is_nested(data_type)
        else data_type
    )


def _values_match(value, expected):
    if isinstance(value, float) and isinstance(expected, float):
        return math.isclose(value, expected, rel_tol=1e-9, abs_tol=1e-9)
    return value == expected
