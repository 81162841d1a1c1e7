"""Helpers for comparing query results regardless of row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from gridposition.plans.catalog import load_duckdb_sql


def collect_rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Collect the result as a list of tuples, preserving row order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(None if isinstance(value, float) else value) for value in row]
    floats = [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]
    return non_floats, floats


def _is_approx_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match in any order, counting duplicates, within a float tolerance."""
    actual, expected = (
        sorted(collect_rows(side), key=_row_sort_key) for side in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            is_close = len(actual_row) == len(expected_row) and all(
                map(_is_approx_equal, actual_row, expected_row)
            )
            assert is_close, f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    result: DataFrame | pa.Table, query_name: str, data_dir: str
) -> None:
    """Assert that the result has the same schema and rows as the named DuckDB query."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_duckdb(load_duckdb_sql(query_name), data_dir)
    actual_schema, expected_schema = (
        [(f.name, str(f.type)) for f in side.schema] for side in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"found columns {actual_schema}, expected {expected_schema}"
    assert_same_rows(actual, expected)
