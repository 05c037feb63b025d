"""Helpers for comparing Spark output with independently computed results."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quotemill.schemas import INPUT_SCHEMAS
from quotemill.sources.datasets import get_current_snapshot

# Engines may round ties in different directions, so these columns can differ by one in the last decimal place.
ROUNDING_TOLERANCES = {
    "price_change": 1e-4,
    "daily_return_pct": 1e-4,
    "moving_avg_7": 1e-4,
    "moving_avg_20": 1e-4,
    "rolling_volatility_20": 1e-4,
    "volume_avg_20": 1e-2,
}
MAX_ROUNDING_MISMATCH_RATE = 0.005


def table_to_tuples(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to row tuples with naive UTC timestamps."""
    columns = [column.to_pylist() for column in table.columns]
    return [
        tuple(
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in row
        )
        for row in zip(*columns, strict=True)
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only `columns`."""
    return sort_rows(
        table_to_tuples((df.select(*columns) if columns else df).toArrow())
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by non-float columns first, so that floating-point error does not change the order."""
    rows = list(rows)
    float_indices = {
        index
        for row in rows
        for index, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row: tuple) -> list:
        column_keys = [
            (0,) if value is None else (2,) if value != value else (1, value)
            for value in row
        ]
        return [
            column_keys[index]
            for index in sorted(range(len(row)), key=float_indices.__contains__)
        ]

    return sorted(rows, key=sort_key)


def read_snapshot(spark: SparkSession, path: str | Path) -> DataFrame:
    """Read a dataset's current snapshot, inferring the schema from its files."""
    return spark.read.parquet(get_current_snapshot(spark, str(path)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            actual != actual and expected != expected
        )
    return actual == expected


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame's rows match `expected` in any order, within the rounding tolerances."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = sort_rows(map(tuple, expected))
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}: {list(set(actual_rows) ^ set(expected_rows))[:3]}"
    columns, n_rounding_mismatches = df.columns, 0
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        for name, a, b in zip(columns, actual_row, expected_row, strict=True):
            if is_close(a, b):
                continue
            within_tolerance = (
                None not in (a, b)
                and name in ROUNDING_TOLERANCES
                and abs(a - b) < 1.01 * ROUNDING_TOLERANCES[name]
            )
            assert (
                within_tolerance
            ), f"{name} differs: got {actual_row}, expected {expected_row}"
            n_rounding_mismatches += 1
    assert n_rounding_mismatches <= MAX_ROUNDING_MISMATCH_RATE * len(
        actual_rows
    ), f"{n_rounding_mismatches} of {len(actual_rows)} rows differ in their last digit"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the DataFrame's columns and rows match the SQL result, and return the row count."""
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.column_names
    assert_rows(df, table_to_tuples(expected))
    return expected.num_rows
