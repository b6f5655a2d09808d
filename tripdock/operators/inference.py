"""Infer column types from every cell of a file in a single aggregation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bit_or, col, count, posexplode_outer

from tripdock.functions.cells import (
    STRING,
    TYPES_WITH_TIMES,
    infer_type_bit,
    common_type,
)
from tripdock.functions.sql_text import identifier


def classify_cells(
    records: DataFrame, cells: Column, keep_columns: Sequence[str]
) -> DataFrame:
    """Explode to one row per cell, with ``keep_columns``, a 1-based ``column_no`` and ``kind``.

    A record with a null cell array produces one row with a null ``column_no``.
    """
    exploded = records.select(
        *keep_columns, posexplode_outer(cells).alias("position", "cell")
    )
    column_no = (col("position") + 1).cast("bigint")
    return exploded.select(
        *keep_columns,
        column_no.alias("column_no"),
        infer_type_bit("cell").alias("kind"),
    )


def aggregate_cell_kinds(
    records: DataFrame, cells: Column, keys: Sequence[str]
) -> DataFrame:
    """Compute ``n_cells``, ``n_values`` and the ``kinds`` type bitmask per key and ``column_no``.

    Each task pre-aggregates to one row per key and column, so large files don't cause skew.
    """
    return (
        classify_cells(records, cells, keys)
        .groupBy(*keys, "column_no")
        .agg(
            count("*").alias("n_cells"),
            count("kind").alias("n_values"),
            bit_or("kind").alias("kinds"),
        )
    )


def infer_column_types(
    records: DataFrame, candidates: Sequence[str] = TYPES_WITH_TIMES
) -> dict[str, str]:
    """Map each string column to the first candidate type that is valid for all of its values."""
    column_stats = aggregate_cell_kinds(
        records, array(*map(identifier, records.columns)), []
    )
    inferred = dict(
        column_stats.select("column_no", common_type("kinds", candidates)).collect()
    )
    return {
        name: inferred.get(column_no, STRING)
        for column_no, name in enumerate(records.columns, 1)
    }


def create_table_statement(table: str, column_types: Mapping[str, str]) -> str:
    columns = ", ".join(
        f"{name} {cell_type.upper()}" for name, cell_type in column_types.items()
    )
    return f"CREATE TABLE {table} ({columns})"
