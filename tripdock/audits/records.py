"""Raw record audits for invalid values and files corrected at the source after loading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    map_from_arrays,
)

from tripdock.feeds import ALL_FEEDS, YELLOW, Feed
from tripdock.frames import union_all
from tripdock.functions.cells import blank_as_null
from tripdock.functions.periods import date_of
from tripdock.operators.bags import bag_difference
from tripdock.operators.conform import INVALID_VALUES, conform_to_schema, parse_times
from tripdock.operators.selection import semi_join
from tripdock.operators.trips import normalize_trip_columns
from tripdock.sources.data_folder import read_records, read_reissued_records


def parse_timestamps(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Parse each record's pickup and drop-off as timezone-naive timestamps and count parse failures.

    With ``strict``, the first unparseable timestamp fails the job instead of becoming null.
    """

    def parse_feed(feed: Feed) -> DataFrame:
        raw_df = read_records(spark, data_dir, feed).select(
            "record_id", *feed.time_columns
        )
        return normalize_trip_columns(
            parse_times(raw_df, feed.time_columns, strict=strict), feed
        )

    pickup_date = date_of(col("pickup_at")).alias("pickup_date")
    return union_all(map(parse_feed, ALL_FEEDS)).select(
        "feed", "record_id", "pickup_at", "dropoff_at", pickup_date, "n_unreadable"
    )


def misfit_cell_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every value that would fail a strict load, with its location and expected type."""

    def find_invalid_values(feed: Feed) -> DataFrame:
        expected_types = map_from_arrays(
            lit(feed.columns), lit(list(feed.column_types.values()))
        )
        conformed_df = conform_to_schema(
            read_records(spark, data_dir, feed), feed.column_types
        )
        invalid_df = conformed_df.select(
            "record_id",
            "file_name",
            explode(INVALID_VALUES).alias("column_name", "cell_text"),
        )
        return invalid_df.select(
            lit(feed.name).alias("feed"),
            "record_id",
            "column_name",
            "file_name",
            expected_types[col("column_name")].alias("expected_type"),
            "cell_text",
        )

    return union_all(map(find_invalid_values, ALL_FEEDS))


def reissue_diff(spark: SparkSession, data_dir: str, feed: Feed = YELLOW) -> DataFrame:
    """Return the records added or removed by each corrected file, with before and after counts.

    Trips have no primary key, so an update appears as a delete and an insert.
    """
    compare_columns = ["file_name", *map(blank_as_null, feed.columns)]
    reissued_df = read_reissued_records(spark, data_dir, feed)
    original_df = semi_join(
        read_records(spark, data_dir, feed), reissued_df, "file_name"
    )
    return bag_difference(
        original_df.select(compare_columns), reissued_df.select(compare_columns)
    )


def load_reconciliation(
    spark: SparkSession, data_dir: str, feed: Feed = YELLOW
) -> DataFrame:
    """Reconcile loaded files with the current source. Files not ``in_sync`` need a backfill.

    Only corrected files are compared record by record. The others are only counted.
    """
    loaded_df = read_records(spark, data_dir, feed).select(
        "file_name", lit(1).alias("loaded")
    )
    reissued_df = read_reissued_records(spark, data_dir, feed).select(
        "file_name", lit(1).alias("reissued")
    )
    changes_df = reissue_diff(spark, data_dir, feed).select(
        "file_name", (col("n_after") - col("n_before")).alias("gain")
    )
    count_delta = col("gain")
    return (
        union_all([loaded_df, reissued_df, changes_df])
        .groupBy("file_name")
        .agg(
            count("loaded").alias("n_loaded"),
            coalesce(F.sum("reissued"), count("loaded")).alias("n_source"),
            F.sum(greatest(count_delta, lit(0))).alias("n_missing"),
            F.sum(greatest(-count_delta, lit(0))).alias("n_extra"),
            (count(count_delta) == 0).alias("in_sync"),
        )
    )
