"""Exact profiles of the lake's numeric columns, used to detect incorrectly loaded months."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tripdock.feeds import TAXI_FEEDS, YELLOW, Feed
from tripdock.frames import create_local_df, union_all
from tripdock.functions.cells import BIGINT, DOUBLE
from tripdock.functions.measures import finite_or_null
from tripdock.operators.selection import shape
from tripdock.operators.trimming import trim_outliers
from tripdock.sources.data_folder import read_lake_rows, read_taxi_trips

KEY_MEASURES = ["trip_distance", "fare_amount", "total_amount"]


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of rows and trip columns for each taxi feed in the lake."""
    return union_all(
        shape(read_lake_rows(spark, data_dir, feed).select(feed.columns)).select(
            lit(feed.name).alias("feed"), "*"
        )
        for feed in TAXI_FEEDS
    )


def column_profile(
    spark: SparkSession, data_dir: str, feed: Feed = YELLOW
) -> DataFrame:
    """Return the counts, min, max and mean of every numeric column in each lake object.

    All statistics except ``n_rows`` and ``n_null`` use only finite values. The columns are profiled
    together from a single table of value counts, which is much smaller than the trip data.
    """
    columns = [
        name for name, dtype in feed.column_types.items() if dtype in (BIGINT, DOUBLE)
    ]
    # Keep integers in a separate field, since large ones would lose precision as doubles.
    stack_args = ", ".join(
        (
            f"{index}, {name}, CAST(NULL AS DOUBLE)"
            if feed.column_types[name] == BIGINT
            else f"{index}, CAST(NULL AS BIGINT), {name}"
        )
        for index, name in enumerate(columns)
    )
    value_counts = (
        read_lake_rows(spark, data_dir, feed)
        .selectExpr(
            "object_key",
            f"stack({len(columns)}, {stack_args}) AS (place, whole, fraction)",
        )
        .groupBy("object_key", "place", "whole", "fraction")
        .agg(count("*").alias("weight"))
    )
    raw_value = coalesce(col("whole").cast("double"), "fraction")
    value = finite_or_null(raw_value)
    weight = col("weight")
    column_name = lit(columns)[col("place")].alias("column_name")
    return value_counts.groupBy("object_key", column_name).agg(
        F.sum(weight).alias("n_rows"),
        F.sum(when(raw_value.isNull(), weight).otherwise(0)).alias("n_null"),
        count(value).alias("n_distinct"),
        F.sum(when(value < 0, weight).otherwise(0)).alias("n_negative"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        (F.sum(weight * value) / F.sum(when(value.isNotNull(), weight))).alias(
            "mean_value"
        ),
    )


def plausible_value_ranges(
    spark: SparkSession, data_dir: str, deviations: float = 6
) -> DataFrame:
    """Return distance and amount ranges for validating later loads.

    Values more than ``deviations`` standard deviations from the mean are removed iteratively
    until no outliers remain.
    """
    keys = ["feed", "column_name"]
    values = (
        read_taxi_trips(spark, data_dir)
        .unpivot("feed", KEY_MEASURES, "column_name", "value")
        .filter(finite_or_null(col("value")).isNotNull())
    )
    ranges = trim_outliers(values, keys, deviations).withColumnRenamed(
        "n_passes", "n_rounds"
    )
    expected_keys = [(feed.name, name) for feed in TAXI_FEEDS for name in KEY_MEASURES]
    return (
        create_local_df(spark, expected_keys, "feed string, column_name string")
        .join(ranges, keys, "left")
        .fillna(0, ["n_values", "n_rounds", "n_kept"])
    )
