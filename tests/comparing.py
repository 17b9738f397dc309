"""Helpers for comparing Spark results with DuckDB results and with each other."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from keelwatch.schemas import INPUT_TABLES


def connect_duckdb(folder: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in the folder."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in INPUT_TABLES:
        connection.execute(
            f"CREATE VIEW {table.name} AS FROM read_parquet('{folder}/{table.name}.parquet')"
        )
    return connection


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts with UTC timestamps, in a sort order that ignores floating-point noise."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(map(_to_utc, table.to_pylist()), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _is_close(
            actual_row, expected_row
        ), f"\n  found {actual_row}\n wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(result: DataFrame, folder: Path | str, query: str) -> None:
    """Assert that the result has the same column names, types and rows as the DuckDB query."""
    expected = connect_duckdb(folder).sql(query).to_arrow_table()
    actual_schema = result.schema.simpleString()
    expected_schema = from_arrow_schema(expected.schema).simpleString()
    assert (
        actual_schema == expected_schema
    ), f"\n  found {actual_schema}\n wanted {expected_schema}"
    assert_same_rows(result, expected)


def _to_utc(value):
    if isinstance(value, dict):
        return {name: _to_utc(item) for name, item in value.items()}
    if isinstance(value, list):
        return [_to_utc(item) for item in value]
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(row: dict) -> tuple:
    exact_values = [
        repr(value)
        for value in row.values()
        if not isinstance(value, float | list | dict)
    ]
    return exact_values, [
        f"{value:.6g}" for value in row.values() if isinstance(value, float)
    ]


def _is_close(found, wanted) -> bool:
    if isinstance(found, dict) and isinstance(wanted, dict):
        return found.keys() == wanted.keys() and all(
            _is_close(found[name], wanted[name]) for name in found
        )
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
