"""Helpers for comparing Spark results with DuckDB SQL over the same tables."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from runledger.sources.tables import INPUT_SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            pattern = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(pattern)).create_view(name)
        return pa.table(conn.sql(sql))


def collect_records(table: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of the system time zone."""
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def collect_tuples(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls last."""
    rows = [
        tuple(row[name] for name in columns or row) for row in collect_records(table)
    ]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "timestamp"
    return str(data_type).removeprefix("large_")


def _values_equal(column: str, actual, expected) -> bool:
    if column == "payload":
        return json.loads(actual) == json.loads(expected)
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-9)
    return actual == expected


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    """Assert that the result matches the query's column names, types and rows, ignoring row order."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, sql)
    schemas = [
        [(f.name, _normalize_type(f.type)) for f in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(
        collect_tuples(actual), collect_tuples(expected)
    ):
        assert all(
            map(_values_equal, actual.column_names, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
