"""Row numbers and lag values for groups that are too large for a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    max_by,
    row_number,
    shiftright,
)

BUCKET_BITS = 16


def with_row_numbers(
    df: DataFrame, key: str, order_by: str, bucket_bits: int = BUCKET_BITS
) -> DataFrame:
    """Add a 1-based ``position`` per key, ordered by an integer column unique within the key.

    A window partitioned by the key alone would sort a whole group in one task. Instead, rows are
    ranked within range buckets, and each bucket is offset by the row count of the preceding ones.
    Those cumulative counts are also computed in two levels, so every window partition is bounded
    by the bit width of the integers, however dense or sparse they are.
    """
    bucketed_df = df.withColumn("span", shiftright(order_by, bucket_bits))
    bucket_counts = (
        bucketed_df.groupBy(key, "span")
        .agg(count("*").alias("n_rows"))
        .withColumn("region", shiftright("span", (64 - bucket_bits) // 2))
    )
    region_offsets = (
        bucket_counts.groupBy(key, "region")
        .agg(F.sum("n_rows").alias("n_rows"))
        .select(
            key, "region", _count_preceding_rows([key], "region").alias("before_region")
        )
    )
    bucket_offset = col("before_region") + _count_preceding_rows(
        [key, "region"], "span"
    )
    offsets = bucket_counts.join(region_offsets, [key, "region"]).select(
        key, "span", bucket_offset.alias("offset")
    )

    rank = row_number().over(Window.partitionBy(key, "span").orderBy(order_by))
    position = (col("offset") + rank).alias("position")
    return bucketed_df.join(offsets, [key, "span"]).select(*df.columns, position)


def with_previous_value(
    df: DataFrame, key: str, order_by: Column, bucket: Column, value: Column
) -> DataFrame:
    """Add ``previous``, the lag of ``value`` within each key. ``value`` must not be null.

    ``bucket`` is a coarser form of ``order_by``, such as its day. Each bucket is a separate window
    partition, and its first row takes the last value of the previous bucket.
    """
    bucketed_df = df.withColumn("span", bucket)
    previous_bucket_value = lag("last").over(Window.partitionBy(key).orderBy("span"))
    boundary_values = (
        bucketed_df.groupBy(key, "span")
        .agg(max_by(value, order_by).alias("last"))
        .select(key, "span", previous_bucket_value.alias("handed_on"))
    )
    lag_in_bucket = lag(value).over(Window.partitionBy(key, "span").orderBy(order_by))
    previous = coalesce(lag_in_bucket, "handed_on").alias("previous")
    return bucketed_df.join(boundary_values, [key, "span"]).select(
        *df.columns, previous
    )


def _count_preceding_rows(partition_by: list[str], order_by: str) -> Column:
    return F.sum("n_rows").over(
        Window.partitionBy(*partition_by).orderBy(order_by)
    ) - col("n_rows")
