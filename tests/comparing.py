"""Assertion helpers that compare DataFrames with expected rows and DuckDB query results."""

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from tests.samples import DATASET_SCHEMAS

# Ratios and interpolated values may differ by floating-point error. All other values must match exactly.
UNROUNDED_COLUMNS = {
    "average_sale_amount",
    "clipped_average",
    "median_amount",
    "p90_amount",
}
UNROUNDED_COLUMNS |= {
    "revenue_share",
    "cumulative_share",
    "usual_unit_price",
    "price_ratio",
}

DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "BOOLEAN": "boolean",
}


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over a data directory and return its rows."""
    with duckdb.connect() as connection:
        for name in DATASET_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).fetchall()


def assert_rows(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame has exactly the expected rows, including duplicates, in any order."""
    actual_rows = sorted(map(tuple, actual_df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    tolerances = [
        1e-12 if name in UNROUNDED_COLUMNS else 0.0 for name in actual_df.columns
    ]
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        matches = (
            _values_match(*values)
            for values in zip(row, expected_row, tolerances, strict=True)
        )
        assert all(matches), f"{row} differs from {expected_row}"


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame's columns, types and rows match the DuckDB query result."""
    column_info = query_duckdb(data_dir, f"DESCRIBE {sql}")
    assert actual_df.dtypes == [
        (name, DUCKDB_TO_SPARK_TYPES[sql_type]) for name, sql_type, *_ in column_info
    ]
    assert_rows(actual_df, query_duckdb(data_dir, sql))


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    """Build a sort key that compares floats last, so that rounding error does not reorder the rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    floats = [
        (index, value) for index, value in enumerate(row) if isinstance(value, float)
    ]
    return exact_values, [
        (index, 1, 0) if math.isnan(value) else (index, 0, value)
        for index, value in floats
    ]
