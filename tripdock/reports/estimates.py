"""Approximate profiles based on fixed-size sketches, for feeds too large to profile exactly.

Each profile scans the data once and shuffles only sketches. The results have no exact SQL
equivalent, so they are tested against their error bounds instead.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    struct,
)

from tripdock.feeds import ALL_FEEDS, YELLOW, Feed
from tripdock.frames import create_local_df, union_all
from tripdock.functions.cells import blank_as_null
from tripdock.functions.measures import finite_or_null
from tripdock.reports.profiles import KEY_MEASURES
from tripdock.sources.data_folder import read_records, read_taxi_trips

# 2 ** 14 registers give a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# Counts are overestimated by less than 0.05% of the total record count.
TRACKED_VALUES = 6_000
# Merge per-task sketches into this many buckets first, to avoid merging them all in one task.
MERGE_BUCKETS = 256


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact non-null count and approximate distinct count per feed and raw column."""

    def build_sketches(feed: Feed) -> DataFrame:
        agg_exprs = [
            struct(
                lit(feed.name).alias("feed"),
                lit(name).alias("column_name"),
                count(name).alias("n_values"),
                hll_sketch_agg(name, HLL_PRECISION).alias("sketch"),
            )
            for name in feed.columns
        ]
        sketches = _group_by_merge_bucket(spark, data_dir, feed).agg(
            array(agg_exprs).alias("columns")
        )
        return sketches.select(inline("columns"))

    zero_counts_df = create_local_df(
        spark,
        [(feed.name, name, 0) for feed in ALL_FEEDS for name in feed.columns],
        "feed string, column_name string, n_values bigint",
    )
    return (
        union_all([*map(build_sketches, ALL_FEEDS), zero_counts_df])
        .groupBy("feed", "column_name")
        .agg(
            F.sum("n_values").alias("n_values"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def approx_frequent_values(
    spark: SparkSession, data_dir: str, feed: Feed = YELLOW, min_share: float = 0.015
) -> DataFrame:
    """Find hot keys and placeholders: values making up at least ``min_share`` of a raw column."""
    # At most 1 / min_share values can reach the threshold, and null also takes a sketch slot.
    n_candidates = math.ceil(1 / min_share) + 1
    agg_exprs = [
        struct(
            lit(name).alias("column_name"),
            expr(f"approx_top_k_accumulate({name}, {TRACKED_VALUES})").alias("sketch"),
        )
        for name in feed.columns
    ]
    merge_expr = f"approx_top_k_combine(sketch, {TRACKED_VALUES})"
    return (
        _group_by_merge_bucket(spark, data_dir, feed)
        .agg(count("*").alias("n_records"), array(agg_exprs).alias("columns"))
        .select("n_records", inline("columns"))
        .groupBy("column_name")
        .agg(
            F.sum("n_records").alias("n_records"),
            expr(f"approx_top_k_estimate({merge_expr}, {n_candidates})").alias(
                "candidates"
            ),
        )
        .select("column_name", "n_records", inline("candidates"))
        .withColumnsRenamed({"item": "cell_text", "count": "approx_count"})
        .filter(col("cell_text").isNotNull())
        .filter(col("approx_count") >= min_share * col("n_records"))
        .drop("n_records")
    )


def approx_amount_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate percentiles of finite distances and amounts per lake object, to compare months."""
    probabilities = [percent / 100 for percent in percents]
    agg_exprs = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("n_values"),
            percentile_approx(name, probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        for name in KEY_MEASURES
    ]
    percentile_map = map_from_arrays(
        lit(list(percents)).cast("array<bigint>"), "quantiles"
    )
    return (
        read_taxi_trips(spark, data_dir)
        .withColumns({name: finite_or_null(col(name)) for name in KEY_MEASURES})
        .groupBy("feed", "object_key")
        .agg(array(agg_exprs).alias("columns"))
        .select("feed", "object_key", inline("columns"))
        .select("*", explode(percentile_map).alias("pct", "approx_value"))
        .select("feed", "object_key", "column_name", "pct", "n_values", "approx_value")
    )


def _group_by_merge_bucket(
    spark: SparkSession, data_dir: str, feed: Feed
) -> GroupedData:
    records = read_records(spark, data_dir, feed).select(
        *map(blank_as_null, feed.columns)
    )
    return records.withColumn("slice", spark_partition_id() % MERGE_BUCKETS).groupBy(
        "slice"
    )
