"""Row samples for inspecting data before or after a load."""

from pyspark.sql import DataFrame, SparkSession

from tripdock.feeds import YELLOW, Feed
from tripdock.functions.cells import blank_as_null
from tripdock.operators.selection import top_n_by_id, preview, sample_per_group
from tripdock.sources.data_folder import read_lake_rows, read_records


def csv_head_sample(
    spark: SparkSession, data_dir: str, feed: Feed = YELLOW, size: int = 100
) -> DataFrame:
    """Return the first ``size`` records of each file as strings, numbered in ``row_no``."""
    head_df = top_n_by_id(
        read_records(spark, data_dir, feed), ["file_name"], "record_id", size
    )
    return head_df.select("file_name", "row_no", *map(blank_as_null, feed.columns))


def random_inspection_sample(
    spark: SparkSession,
    data_dir: str,
    feed: Feed = YELLOW,
    size: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Return a seeded random sample of each file, since its first records aren't representative."""
    records = read_records(spark, data_dir, feed)
    return sample_per_group(records, ["file_name"], "record_id", size, seed)


def table_preview(
    spark: SparkSession, data_dir: str, feed: Feed = YELLOW, limit: int = 10
) -> DataFrame:
    """Return the earliest trips in the lake, in an order independent of the storage layout."""
    trips = read_lake_rows(spark, data_dir, feed).select(feed.columns)
    return preview(trips, limit, order_by=[feed.pickup_column])
