"""Helpers for comparing Spark results with DuckDB SQL results on the same input tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def to_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted deterministically by value."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    """Sort rows by non-float values first, so that rounding errors do not change the order."""

    def sort_key(row: tuple) -> tuple:
        exact_keys = [repr(value) for value in row if not isinstance(value, float)]
        float_keys = [
            (isinstance(value, float), _float_sort_key(value)) for value in row
        ]
        return exact_keys, float_keys

    return sorted(map(tuple, rows), key=sort_key)


def _float_sort_key(value: object) -> tuple[bool, float]:
    if not isinstance(value, float):
        return False, 0.0
    return (True, 0.0) if math.isnan(value) else (False, value)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    return actual == expected


def assert_rows(actual: DataFrame | pa.Table, expected) -> None:
    """Assert that ``actual`` and ``expected`` contain the same rows, ignoring order."""
    actual, expected = to_sorted_tuples(actual), sort_rows(expected)
    mismatches = [
        pair for pair in zip(actual, expected) if not all(map(_values_match, *pair))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; the first as (actual, expected): {mismatches[0]}"
    assert [len(row) for row in actual] == [
        len(row) for row in expected
    ], "sizes differ"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows."""
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert_rows(actual, to_sorted_tuples(expected))
