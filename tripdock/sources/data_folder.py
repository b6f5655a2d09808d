"""Read the Parquet tables in a data directory, used by the audits and reports.

``<feed>_csv``
    A feed's records as string columns, with their ``file_name`` and a unique ``record_id`` that
    increases in file order.
``<feed>_reissue_csv``
    The same schema, for corrected versions of entire files.
``<feed>_lake``
    Typed trips, each with its ``object_key`` in the lake.
``downloads``
    One row per download attempt: ``download_id``, ``url``, ``file_name``, ``fetched_at``,
    ``http_status`` and the response body's ``header_line``.
``download_lines``
    The remaining lines of each response body: ``download_id``, ``line_no`` and ``line_text``.
``raw_lines``
    Complete files, including headers, that may contain multiline records: ``file_id``,
    ``line_no`` and ``line_text``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripdock import storage
from tripdock.feeds import TAXI_FEEDS, Feed
from tripdock.frames import union_all
from tripdock.functions.cells import BIGINT, STRING, build_schema
from tripdock.operators.trips import normalize_trip_columns

DOWNLOADS_SCHEMA = (
    "download_id bigint, url string, file_name string, fetched_at timestamp_ntz, "
    "http_status int, header_line string"
)
LINES_SCHEMA = "download_id bigint, line_no bigint, line_text string"


def record_schema(feed: Feed) -> StructType:
    column_types = dict.fromkeys(feed.columns, STRING)
    return build_schema({"record_id": BIGINT, "file_name": STRING, **column_types})


def read_records(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return _read(spark, data_dir, f"{feed}_csv", record_schema(feed))


def read_reissued_records(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return _read(spark, data_dir, f"{feed}_reissue_csv", record_schema(feed))


def read_lake_rows(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    schema = build_schema({"object_key": STRING, **feed.column_types})
    return _read(spark, data_dir, f"{feed}_lake", schema)


def read_taxi_trips(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed] = TAXI_FEEDS
) -> DataFrame:
    """Union the feeds' lake rows, with ``feed``, ``pickup_at`` and ``dropoff_at`` columns."""
    return union_all(
        normalize_trip_columns(read_lake_rows(spark, data_dir, feed), feed)
        for feed in feeds
    )


def read_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "downloads", DOWNLOADS_SCHEMA)


def read_download_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "download_lines", LINES_SCHEMA)


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(
        spark, data_dir, "raw_lines", "file_id bigint, line_no bigint, line_text string"
    )


def _read(
    spark: SparkSession, data_dir: str, table: str, schema: str | StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(storage.join(data_dir, f"{table}.parquet"))
