"""Filter the log of download attempts, and validate and parse the downloaded lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    size,
    split,
    struct,
    when,
)

from tripdock.feeds import ALL_FEEDS, Feed
from tripdock.functions.csv_lines import field_count, malformed_reason, split_fields
from tripdock.operators.lookups import join_lookup


def is_csv_response() -> Column:
    """Check whether an attempt returned HTTP 200 and a first line that looks like a CSV header."""
    is_csv = (col("http_status") == 200) & col("header_line").contains(",")
    return coalesce(is_csv, lit(False))


def recency_key() -> Column:
    """Return a sort key that is greatest for the latest attempt. Ties go to the higher id."""
    return struct("fetched_at", "download_id")


def with_feed_and_period(
    downloads: DataFrame, feeds: Sequence[Feed] = ALL_FEEDS
) -> DataFrame:
    """Add ``feed`` and ``period`` parsed from the file name, or null if it matches no feed."""
    name = col("file_name")
    return downloads.withColumns(
        {
            "feed": coalesce(*[when(f.file_name.matches(name), f.name) for f in feeds]),
            "period": coalesce(*[f.file_name.period_column(name) for f in feeds]),
        }
    )


def filter_usable_downloads(downloads: DataFrame) -> DataFrame:
    """Return the attempts that downloaded a feed's monthly file, adding ``feed``, ``period`` and
    the header's ``n_columns``."""
    n_columns = size(split("header_line", ","))
    return (
        with_feed_and_period(downloads)
        .filter(is_csv_response() & col("feed").isNotNull())
        .withColumn("n_columns", n_columns)
    )


def get_latest_downloads(downloads: DataFrame) -> DataFrame:
    """Return the latest usable attempt per feed and month. ``n_superseded`` counts earlier ones."""
    latest = max_by(struct("download_id", "header_line", "n_columns"), recency_key())
    return (
        filter_usable_downloads(downloads)
        .groupBy("feed", "period")
        .agg(latest.alias("latest"), (count("*") - 1).alias("n_superseded"))
        .select("feed", "period", "latest.*", "n_superseded")
    )


def count_lines(lines: DataFrame) -> DataFrame:
    return lines.groupBy("download_id").agg(count("*").alias("n_lines"))


def with_line_counts(downloads: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``n_lines``, which is 0 for downloads with no lines."""
    return downloads.join(count_lines(lines), "download_id", "left").fillna(
        0, ["n_lines"]
    )


def validate_lines(lines: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return the lines of the given downloads with a ``defect`` column, null for valid records.

    ``downloads`` must have ``n_columns``. Possible defects are ``empty``, ``bad_quoting``,
    ``too_few_fields`` and ``too_many_fields``.
    """
    line = col("line_text")
    reason = malformed_reason(col("n_fields"), col("n_columns"))
    defect = when(line == "", "empty").otherwise(reason)
    return (
        join_lookup(
            lines,
            downloads.select("download_id", "n_columns"),
            "download_id",
            "line_no",
        )
        .withColumn("n_fields", field_count(line))
        .select(*lines.columns, defect.alias("defect"))
    )


def is_malformed() -> Column:
    """Check whether a line from ``validate_lines`` is neither a valid record nor empty."""
    return coalesce(col("defect") != "empty", lit(False))


def parse_download_records(
    lines: DataFrame, downloads: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return ``download_id``, the download's ``extra_columns`` and ``cells`` per valid record."""
    line = col("line_text")
    lookup = downloads.select("download_id", "n_columns", *extra_columns)
    return (
        join_lookup(lines, lookup, "download_id", "line_no")
        .filter(field_count(line) == col("n_columns"))
        .select("download_id", *extra_columns, split_fields(line).alias("cells"))
    )
