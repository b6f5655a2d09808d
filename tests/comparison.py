"""Helpers for comparing Spark results with DuckDB and reference implementations."""

import math
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame

TABLES = [
    "yellow_csv",
    "green_csv",
    "fhv_csv",
    "yellow_reissue_csv",
    "yellow_lake",
    "green_lake",
    "downloads",
    "download_lines",
]

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.read_parquet(str(Path(data_dir, f"{table}.parquet"))).create_view(
            table
        )
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, ignoring row order."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets. Floats use a tolerance, and NaN equals NaN."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} is not {expected_row}"


def reference_trim_outliers(values, n_stddevs=6):
    """Trim outliers with NumPy and return a tuple matching the columns of ``trim_outliers``."""
    inliers, n_passes = np.array(values), 0
    while (
        is_outlier := np.abs(inliers - inliers.mean()) > n_stddevs * inliers.std()
    ).any():
        inliers = inliers[~is_outlier]
        n_passes = n_passes + 1
    return (
        len(values),
        n_passes,
        len(inliers),
        *map(float, (inliers.min(), inliers.max(), inliers.mean())),
    )


def _row_sort_key(row: tuple) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float)]
    rounded = [
        f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row
    ]
    return exact, rounded


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
