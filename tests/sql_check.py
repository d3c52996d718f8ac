"""Helpers for comparing a DataFrame with the result of a DuckDB query."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from doorplate.sources.tables import TABLE_SCHEMAS, table_path


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against views of the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = table_path(data_dir, name)
            files = f"{path}/*.parquet" if Path(path).is_dir() else path
            if Path(path).exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(statement))


def _normalize_table(table: pa.Table) -> pa.Table:
    """Sort columns by name, cast timestamps to integers and sort rows deterministically."""
    columns = {}
    for name in sorted(table.column_names):
        column = table[name]
        columns[name] = (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        )
    sort_keys = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_keys])


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> int:
    """Assert that `df` has the SQL result's schema and rows, in any order. Return the row count."""
    actual = _normalize_table(df.toArrow())
    expected = _normalize_table(run_sql(statement, data_dir))
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\ninstead of\n{expected.schema}"
    if not actual.equals(expected):
        for actual_row, expected_row in zip(actual.to_pylist(), expected.to_pylist()):
            assert all(
                _values_equal(actual_row[name], expected_row[name])
                for name in actual_row
            ), f"{actual_row} instead of {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} of {expected.num_rows} rows"
    return actual.num_rows
