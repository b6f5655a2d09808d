"""Standard trip summary reports. Duplicate trips and refunds are included."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    map_from_entries,
    struct,
    trim,
    try_element_at,
    unix_date,
    when,
)

from tripdock.feeds import FHV
from tripdock.functions.cells import is_missing
from tripdock.functions.measures import minutes_between
from tripdock.functions.periods import date_of, month_of, period_of
from tripdock.functions.text import ascii_upper
from tripdock.operators.selection import top_n_per_group
from tripdock.sinks.catalog import CatalogDatabase
from tripdock.sinks.database import Database
from tripdock.sources.data_folder import read_records, read_taxi_trips


def daily_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, distance, revenue, mean duration and rolling 7-day trips per feed and day.

    Trips with a negative duration are excluded from the mean duration only.
    """
    pickup = col("pickup_at")
    dropoff = col("dropoff_at")
    minutes = when(dropoff >= pickup, minutes_between(pickup, dropoff))
    date_window = Window.partitionBy("feed").orderBy(unix_date("pickup_date"))
    return (
        _read_trips_with_pickup_time(spark, data_dir)
        .groupBy("feed", date_of(pickup).alias("pickup_date"))
        .agg(
            count("*").alias("n_trips"),
            F.sum("trip_distance").alias("total_distance"),
            F.sum("total_amount").alias("total_amount"),
            avg(minutes).alias("mean_minutes"),
        )
        .withColumn(
            "n_trips_7d", F.sum("n_trips").over(date_window.rangeBetween(-6, 0))
        )
    )


def monthly_zone_revenue(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Rebuild the ``monthly_zone_revenue`` table of trips and revenue per feed, month and zone."""
    database = database or CatalogDatabase.fresh(spark, "reports")
    amounts = ["fare_amount", "tip_amount", "total_amount"]
    trips_in_month = F.sum("n_trips").over(Window.partitionBy("feed", "month"))
    revenue = (
        _read_trips_with_pickup_time(spark, data_dir)
        .groupBy("feed", month_of(col("pickup_at")).alias("month"), "pulocationid")
        .agg(
            count("*").alias("n_trips"), *[F.sum(name).alias(name) for name in amounts]
        )
        .select(
            "feed",
            period_of(col("month")).alias("pickup_month"),
            "pulocationid",
            "n_trips",
            *amounts,
            (col("n_trips") / trips_in_month).alias("trip_share"),
        )
    )
    database.replace("monthly_zone_revenue", revenue)
    return database.read("monthly_zone_revenue")


def top_routes_by_month(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return each month's busiest routes across both taxi feeds. Ties go to the lower zone IDs."""
    route_keys = ["pulocationid", "dolocationid"]
    routes = (
        _read_trips_with_pickup_time(spark, data_dir)
        .filter(col("pulocationid").isNotNull() & col("dolocationid").isNotNull())
        .groupBy(month_of(col("pickup_at")).alias("month"), *route_keys)
        .agg(count("*").alias("n_trips"), avg("total_amount").alias("mean_total"))
    )
    return top_n_per_group(
        routes, ["month"], [desc("n_trips"), *route_keys], limit
    ).select(
        period_of(col("month")).alias("pickup_month"),
        col("row_no").alias("route_rank"),
        *route_keys,
        "n_trips",
        "mean_total",
    )


def fhv_base_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per dispatching base and monthly file, reporting 0 where a base is absent.

    Base numbers are trimmed and uppercased before grouping.
    """
    records = read_records(spark, data_dir, FHV).filter(
        FHV.file_name.matches(col("file_name"))
    )
    # File names are monthly, so this list and each base's map are bounded by the number of months.
    file_names = [name for (name,) in records.select("file_name").distinct().collect()]
    counts = struct(
        count("*").alias("n_trips"),
        count_if(is_missing("pulocationid")).alias("n_without_zone"),
    )
    base_counts = (
        records.filter(~is_missing("dispatching_base_num"))
        .groupBy(
            ascii_upper(trim("dispatching_base_num")).alias("base_num"), "file_name"
        )
        .agg(counts.alias("counts"))
        .groupBy("base_num")
        .agg(
            map_from_entries(collect_list(struct("file_name", "counts"))).alias(
                "by_file"
            )
        )
    )
    file_counts = try_element_at("by_file", "file_name")
    exploded_file_names = explode(lit(file_names).cast("array<string>"))
    return base_counts.withColumn("file_name", exploded_file_names).select(
        "base_num",
        FHV.file_name.leading_period(col("file_name")).alias("period"),
        coalesce(file_counts["n_trips"], lit(0)).alias("n_trips"),
        coalesce(file_counts["n_without_zone"], lit(0)).alias("n_without_zone"),
    )


def _read_trips_with_pickup_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_taxi_trips(spark, data_dir).filter(col("pickup_at").isNotNull())
