"""Jobs that process the log of download attempts and their raw lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, map_concat, when

from tripdock import storage
from tripdock.concurrency import run_jobs_concurrently
from tripdock.feeds import ALL_FEEDS, Feed
from tripdock.frames import create_local_df, create_lookup_df, union_all
from tripdock.functions.csv_lines import make_unique_column_names
from tripdock.operators.conform import INVALID_VALUES, conform_to_schema
from tripdock.operators.downloads import (
    get_latest_downloads,
    parse_download_records,
    is_malformed,
    validate_lines,
    filter_usable_downloads,
    with_line_counts,
)
from tripdock.sinks.folders import replace_folders
from tripdock.sinks.lake import Lake
from tripdock.sources.data_folder import read_download_lines, read_downloads
from tripdock.sources.parquet import read_datasets

UNMAPPED_CELLS = "unplaced_cells"


def store_latest_downloads(
    lake: Lake, downloads: DataFrame, lines: DataFrame
) -> DataFrame:
    """Overwrite each month in the lake with the records from its latest usable download.

    Cells are mapped to the feed's columns by header name. No record is rejected and no value is
    lost: invalid values and values of unknown columns are stored as text in ``unplaced_cells``.

    Returns one row per ``feed`` and ``period``: the ``download_id``, ``n_rows`` in the lake,
    ``n_skipped`` lines that were not records, and ``n_superseded`` earlier downloads.
    """
    latest_df = get_latest_downloads(downloads)
    # Safe to collect: there is at most one row per feed and calendar month.
    latest_downloads = latest_df.collect()

    def store_feed(feed: Feed) -> DataFrame:
        if feed_downloads := [row for row in latest_downloads if row.feed == feed.name]:
            periods = [row.period for row in feed_downloads]
            lake.write_months(
                feed,
                periods,
                _parse_trips(lines, feed_downloads, feed),
                run="latest download",
            )
        period_counts = (
            lake.read(feed).groupBy("period").agg(count("*").alias("n_rows"))
        )
        return period_counts.withColumn("feed", lit(feed.name))

    row_counts = union_all(
        run_jobs_concurrently(lake.spark, store_feed, ALL_FEEDS).values()
    )
    n_rows = coalesce("n_rows", lit(0))
    return (
        with_line_counts(
            create_local_df(lake.spark, latest_downloads, latest_df.schema), lines
        )
        .join(row_counts, ["feed", "period"], "left")
        .select(
            "feed",
            "period",
            "download_id",
            n_rows.alias("n_rows"),
            (col("n_lines") - n_rows).alias("n_skipped"),
            "n_superseded",
        )
    )


def quarantine_lines(
    downloads: DataFrame, lines: DataFrame, quarantine_path: str, valid_path: str
) -> DataFrame:
    """Write the malformed and valid lines of usable downloads to separate folders.

    Both are written in a single pass, and empty lines are dropped. Returns the quarantined lines:
    ``download_id``, ``line_no``, ``reason`` and ``line_text``.
    """
    validated_df = validate_lines(
        lines.filter(col("line_text") != ""), filter_usable_downloads(downloads)
    )
    output_columns = [
        "download_id",
        "line_no",
        col("defect").alias("reason"),
        "line_text",
    ]
    status = when(is_malformed(), "bad").otherwise("good").alias("verdict")
    replace_folders(
        validated_df.select(*output_columns, status),
        "verdict",
        {"bad": quarantine_path, "good": valid_path},
    )
    return read_datasets(
        lines.sparkSession,
        [quarantine_path],
        validated_df.select(output_columns).schema,
    )


def latest_download_to_lake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store each month's latest usable download in a lake at ``output``."""
    lake = Lake(spark, output or storage.new_temp_folder(spark, "lake"))
    downloads = read_downloads(spark, data_dir)
    lines = read_download_lines(spark, data_dir)
    return store_latest_downloads(lake, downloads, lines)


def malformed_line_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route downloaded lines to the ``quarantine`` and ``passed`` folders under ``output``."""
    root = output or storage.new_temp_folder(spark, "lines")
    downloads = read_downloads(spark, data_dir)
    lines = read_download_lines(spark, data_dir)
    return quarantine_lines(
        downloads, lines, storage.join(root, "quarantine"), storage.join(root, "passed")
    )


def _parse_trips(lines: DataFrame, downloads: Sequence[Row], feed: Feed) -> DataFrame:
    """Parse the downloads' lines into the feed's columns, ``period`` and ``unplaced_cells``."""
    headers = create_lookup_df(
        lines.sparkSession,
        [
            (
                row.download_id,
                row.period,
                row.n_columns,
                *_places(row.header_line, feed),
            )
            for row in downloads
        ],
        "download_id bigint, period string, n_columns int, "
        "known array<int>, unknown map<string, int>",
    )
    download_lines = lines.filter(
        col("download_id").isin([row.download_id for row in downloads])
    )
    records = parse_download_records(
        download_lines, headers, "period", "known", "unknown"
    ).selectExpr(
        "period",
        "transform_values(unknown, (name, place) -> cells[place]) AS unknown",
        *[
            f"cells[known[{index}]] AS {name}"
            for index, name in enumerate(feed.columns)
        ],
    )
    unmapped_cells = coalesce(map_concat(INVALID_VALUES, "unknown"), "unknown").alias(
        UNMAPPED_CELLS
    )
    return conform_to_schema(records, feed.column_types).select(
        "period", *feed.columns, unmapped_cells
    )


def _places(header: str, feed: Feed) -> tuple[list[int | None], list[tuple[str, int]]]:
    """Return each feed column's header index or None, and (name, index) for unknown columns."""
    index_by_name = {
        name: index
        for index, name in enumerate(make_unique_column_names(header.split(",")))
    }
    known_indices = [index_by_name.pop(name, None) for name in feed.columns]
    return known_indices, list(index_by_name.items())
