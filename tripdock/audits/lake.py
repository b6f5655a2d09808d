"""Lake audits for out-of-month trips, low-volume days, duplicates and unexpected codes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    last_day,
    median,
    sequence,
    when,
)

from tripdock.feeds import TAXI_FEEDS, YELLOW, Feed
from tripdock.functions.periods import date_of, first_day, month_of, period_of
from tripdock.operators.bags import find_duplicates
from tripdock.operators.selection import exclude_values
from tripdock.operators.trips import case_by_feed
from tripdock.sources.data_folder import read_lake_rows, read_taxi_trips

EXPECTED_FLAGS = ("N", "Y")


def period_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected table name and lake key for each feed and pickup month.

    ``n_elsewhere`` counts the trips stored under a different key.
    """
    counts_df = (
        read_taxi_trips(spark, data_dir)
        .groupBy("feed", month_of(col("pickup_at")).alias("month"), "object_key")
        .agg(count("*").alias("n_rows"))
        .withColumn("period", period_of(col("month")))
    )
    table_name = case_by_feed(
        TAXI_FEEDS, lambda feed: feed.table_name.column_of(col("period"))
    )
    lake_key = case_by_feed(
        TAXI_FEEDS, lambda feed: feed.lake_key.column_of(col("period"))
    )
    return counts_df.groupBy(
        "feed", "period", table_name.alias("table_name"), lake_key.alias("lake_key")
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        _count_rows_where(col("object_key") != lake_key).alias("n_elsewhere"),
    )


def stray_date_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each monthly object's out-of-month trips and dates, and its trips with no pickup time."""
    pickup_month = month_of(col("pickup_date"))
    object_month = first_day(col("period"))
    return (
        _aggregate_by_object_and_date(spark, data_dir)
        .filter(col("period").isNotNull())
        .groupBy("feed", "period")
        .agg(
            _count_rows_where(pickup_month < object_month).alias("n_before"),
            _count_rows_where(pickup_month == object_month).alias("n_within"),
            _count_rows_where(pickup_month > object_month).alias("n_after"),
            _count_rows_where(pickup_month.isNull()).alias("n_undated"),
            count_if(pickup_month != object_month).alias("n_stray_days"),
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
        )
    )


def partition_gap_report(
    spark: SparkSession, data_dir: str, thin_share: float = 0.5
) -> DataFrame:
    """Classify each day of the loaded months as ``missing``, ``thin`` or ``ok``.

    A day is ``thin`` if its row count is nonzero but below ``thin_share`` of the month's median.
    """
    object_dates_df = _aggregate_by_object_and_date(spark, data_dir)
    daily_counts_df = object_dates_df.groupBy("feed", "pickup_date").agg(
        F.sum("n_rows").alias("n_rows")
    )
    month_start = first_day(col("period"))
    calendar_df = (
        object_dates_df.select("feed", "period")
        .distinct()
        .withColumn(
            "pickup_date", explode(sequence(month_start, last_day(month_start)))
        )
    )
    status = (
        when(col("n_rows") == 0, "missing")
        .when(col("n_rows") < thin_share * col("month_median"), "thin")
        .otherwise("ok")
    )
    return (
        calendar_df.join(daily_counts_df, ["feed", "pickup_date"], "left")
        .fillna(0, ["n_rows"])
        .withColumn(
            "month_median", median("n_rows").over(Window.partitionBy("feed", "period"))
        )
        .select(
            "feed", "pickup_date", "n_rows", "month_median", status.alias("verdict")
        )
    )


def repeated_trip_report(
    spark: SparkSession, data_dir: str, feed: Feed = YELLOW
) -> DataFrame:
    """Return duplicate trips with their row count (``n_copies``) and object count (``n_objects``)."""
    duplicates_df = find_duplicates(
        read_lake_rows(spark, data_dir, feed), feed.columns, "object_key"
    )
    return duplicates_df.withColumnRenamed("n_origins", "n_objects")


def unexpected_flags(
    spark: SparkSession, data_dir: str, feed: Feed = YELLOW
) -> DataFrame:
    """Return trips whose store-and-forward flag is non-null and not exactly ``N`` or ``Y``."""
    trips_df = read_lake_rows(spark, data_dir, feed)
    return exclude_values(trips_df, "store_and_fwd_flag", EXPECTED_FLAGS)


def _aggregate_by_object_and_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips by object and pickup date, deriving ``period`` from monthly object keys."""
    period = case_by_feed(
        TAXI_FEEDS, lambda feed: feed.lake_key.period_column(col("object_key"))
    )
    return (
        read_taxi_trips(spark, data_dir)
        .groupBy("feed", "object_key", date_of(col("pickup_at")).alias("pickup_date"))
        .agg(
            count("*").alias("n_rows"),
            F.min("pickup_at").alias("first_pickup"),
            F.max("pickup_at").alias("last_pickup"),
        )
        .withColumn("period", period)
    )


def _count_rows_where(condition: Column) -> Column:
    return F.sum(when(condition, col("n_rows")).otherwise(0))
