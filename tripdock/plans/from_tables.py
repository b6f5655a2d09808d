"""Jobs that load the tables in a data folder into a database and query the results.

If no ``database`` is given, each job uses a new namespace in the cluster's shared folder.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripdock import storage
from tripdock.concurrency import run_jobs_concurrently
from tripdock.feeds import ALL_FEEDS, TAXI_FEEDS, YELLOW, Feed
from tripdock.frames import union_all
from tripdock.functions.cells import blank_as_null
from tripdock.operators.conform import parse_columns
from tripdock.operators.trips import normalize_trip_columns
from tripdock.plans.to_warehouse import merge_records, warehouse_table
from tripdock.reports.loads import aggregate_trips
from tripdock.sinks.catalog import CatalogDatabase
from tripdock.sinks.database import Database
from tripdock.sinks.folders import replace_folders
from tripdock.sinks.rejects import RejectStore
from tripdock.sinks.warehouse import DAY, SOURCE
from tripdock.sources.data_folder import (
    read_lake_rows,
    read_records,
    read_reissued_records,
)

REVENUE_BY_VENDOR_AND_PAYMENT = """
    SELECT vendorid,
           payment_type,
           count(*) AS n_rows,
           count(tpep_pickup_datetime) AS n_with_pickup,
           min(tpep_pickup_datetime) AS first_pickup,
           max(tpep_pickup_datetime) AS last_pickup,
           sum(total_amount) AS total_amount
    FROM yellow_taxi_data
    GROUP BY vendorid, payment_type
"""


def sql_query(
    spark: SparkSession,
    data_dir: str,
    sql: str = REVENUE_BY_VENDOR_AND_PAYMENT,
    database: Database | None = None,
) -> DataFrame:
    """Load the yellow trips into the ``yellow_taxi_data`` table and run a SQL query against it."""
    database = database or CatalogDatabase.fresh(spark, "trips")
    trips = read_lake_rows(spark, data_dir, YELLOW).select(YELLOW.columns)
    database.replace("yellow_taxi_data", trips)
    return database.query(sql)


def table_inventory(
    spark: SparkSession,
    data_dir: str,
    database: CatalogDatabase | None = None,
    output: str | None = None,
) -> DataFrame:
    """Create a table under ``output`` for each monthly object, and list the tables and sizes.

    All tables for a feed are written in a single job.
    """
    database = database or CatalogDatabase.fresh(spark, "trips")
    root = output or storage.new_temp_folder(spark, "tables")

    def load_feed(feed: Feed) -> None:
        df = read_lake_rows(spark, data_dir, feed)
        keys = [key for (key,) in _get_monthly_object_keys(df, feed).collect()]
        tables = {key: feed.table_name.of(feed.lake_key.period_in(key)) for key in keys}
        folders = {key: storage.join(root, table) for key, table in tables.items()}
        replace_folders(df.filter(col("object_key").isin(keys)), "object_key", folders)
        for key, table in tables.items():
            database.register_external(table, folders[key], feed.schema)

    run_jobs_concurrently(spark, load_feed, TAXI_FEEDS)
    return database.inventory()


def unified_trips(
    spark: SparkSession, data_dir: str, database: CatalogDatabase | None = None
) -> DataFrame:
    """Build the ``unified_trips`` table from the records of all feeds, partitioned by feed.

    Invalid values become null without dropping the record. Columns missing from a feed are null.
    """
    database = database or CatalogDatabase.fresh(spark, "trips")

    def read_normalized_trips(feed: Feed) -> DataFrame:
        records = read_records(spark, data_dir, feed)
        return normalize_trip_columns(parse_columns(records, feed.column_types), feed)

    trips = union_all(map(read_normalized_trips, ALL_FEEDS)).select(
        "feed",
        "pickup_at",
        "dropoff_at",
        "pulocationid",
        "dolocationid",
        "total_amount",
        blank_as_null("dispatching_base_num"),
    )
    database.replace_partitioned("unified_trips", trips, ["feed"])
    return database.read("unified_trips").select(trips.columns)


def warehouse_date_range_read(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2020, 10, 30, 18),
    end: datetime = datetime(2020, 11, 3),
    database: CatalogDatabase | None = None,
) -> DataFrame:
    """Rebuild the yellow warehouse table and read a pickup time range with partition pruning."""
    database = database or CatalogDatabase.fresh(spark, "trips")
    table = warehouse_table(database, YELLOW.lake_prefix, YELLOW.pickup_column)
    table.rebuild(read_lake_rows(spark, data_dir, YELLOW).select(YELLOW.columns))
    return table.read(start, end)


def warehouse_month_upsert(
    spark: SparkSession,
    data_dir: str,
    database: CatalogDatabase | None = None,
    rejects: RejectStore | None = None,
) -> DataFrame:
    """Load the yellow records into the warehouse, upsert the corrected files, and return the
    row count and revenue per day and source file."""
    database = database or CatalogDatabase.fresh(spark, "trips")
    rejects = rejects or RejectStore(spark, storage.new_temp_folder(spark, "rejected"))
    table = warehouse_table(database, YELLOW.lake_prefix, YELLOW.pickup_column)
    merge_records(table, read_records(spark, data_dir, YELLOW), YELLOW, rejects)
    merge_records(
        table, read_reissued_records(spark, data_dir, YELLOW), YELLOW, rejects
    )
    totals = aggregate_trips(table.read(with_day=True), YELLOW, [DAY, SOURCE])
    return totals.select(DAY, SOURCE, "n_rows", "total_amount")


def _get_monthly_object_keys(df: DataFrame, feed: Feed) -> DataFrame:
    return (
        df.select("object_key")
        .distinct()
        .filter(feed.lake_key.matches(col("object_key")))
    )
