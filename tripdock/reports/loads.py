"""Summaries of loaded data, read back from the database tables, the lake and the warehouse."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tripdock.feeds import Feed
from tripdock.frames import create_local_df, union_all
from tripdock.functions.periods import month_of, period_of
from tripdock.sinks.database import Database
from tripdock.sinks.lake import Lake
from tripdock.sinks.warehouse import DAY, DayTable


def aggregate_trips(
    trips: DataFrame, feed: Feed, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Group trips by ``keys`` and compute ``n_rows``, ``first_pickup``, ``last_pickup``,
    ``last_dropoff``, any ``extra_aggs``, and ``total_amount`` if the feed has that column.
    """
    revenue_aggs = [
        F.sum(name).alias(name) for name in feed.columns if name == "total_amount"
    ]
    return trips.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        F.min(feed.pickup_column).alias("first_pickup"),
        F.max(feed.pickup_column).alias("last_pickup"),
        F.max(feed.dropoff_column).alias("last_dropoff"),
        *extra_aggs,
        *revenue_aggs,
    )


def summarize_warehouse_days(
    table: DayTable, feed: Feed, *extra_aggs: Column
) -> DataFrame:
    """Aggregate a warehouse table's trips by ``pickup_date``, with ``feed`` as the first column."""
    totals = aggregate_trips(table.read(with_day=True), feed, [DAY], *extra_aggs)
    return totals.select(lit(feed.name).alias("feed"), "*")


def summarize_pickup_months(trips: DataFrame, feed: Feed) -> DataFrame:
    """Aggregate trips by ``pickup_month``, regardless of their source file."""
    totals = aggregate_trips(
        trips, feed, [month_of(col(feed.pickup_column)).alias("pickup_month")]
    )
    return totals.withColumn("pickup_month", period_of(col("pickup_month")))


def summarize_lake_months(lake: Lake, feed: Feed) -> DataFrame:
    """Return the ``run``, trip aggregates and ``n_rejected`` per completed ``period`` of a feed."""
    runs = [
        (feed.name, period, run) for period, run in lake.finished_months(feed).items()
    ]
    period_col = feed.file_name.period_column(col("file_name")).alias("period")
    reject_counts = (
        lake.rejects.read().groupBy(period_col).agg(count("*").alias("n_rejected"))
    )
    return (
        create_local_df(lake.spark, runs, "feed string, period string, run string")
        .join(aggregate_trips(lake.read(feed), feed, ["period"]), "period", "left")
        .join(reject_counts, "period", "left")
        .fillna(0, ["n_rows", "n_rejected"])
    )


def summarize_monthly_tables(
    database: Database, feed: Feed, periods: Sequence[str] | None = None
) -> DataFrame:
    """Return the ``table_name``, ``loaded`` flag and trip aggregates for each month.

    ``periods`` defaults to the months that have a table.
    """
    existing_tables = [
        name for name in database.table_names() if feed.table_name.period_in(name)
    ]
    requested_tables = (
        existing_tables
        if periods is None
        else [feed.table_name.of(period) for period in periods]
    )
    trip_dfs = [
        create_local_df(database.spark, [], feed.schema.add("table_name", "string"))
    ] + [
        database.read(name).withColumn("table_name", lit(name))
        for name in requested_tables
        if name in existing_tables
    ]
    table_statuses = [(name, name in existing_tables) for name in requested_tables]
    return (
        create_local_df(
            database.spark, table_statuses, "table_name string, loaded boolean"
        )
        .join(
            aggregate_trips(union_all(trip_dfs), feed, ["table_name"]),
            "table_name",
            "left",
        )
        .fillna(0, ["n_rows"])
    )
