"""Change detection for files that were downloaded more than once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    col,
    count,
    expr,
    struct,
    when,
    xxhash64,
)

from tripdock.frames import checkpoint_reliably
from tripdock.functions.periods import date_of
from tripdock.operators.downloads import recency_key, filter_usable_downloads
from tripdock.operators.lookups import join_lookup
from tripdock.operators.positions import with_row_numbers, with_previous_value
from tripdock.operators.selection import semi_join
from tripdock.sources.data_folder import read_download_lines, read_downloads


def unchanged_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each usable download with the file's previous one to avoid redundant reloads.

    The verdict is ``first``, ``identical``, ``reordered`` (only the line order differs) or
    ``changed``. A checksum mismatch proves a change, which resolves most pairs without shuffling
    lines. Matching checksums are inconclusive, so those pairs are compared line by line.
    """
    lines = read_download_lines(spark, data_dir)
    pairs = checkpoint_reliably(
        _pair_with_previous_download(
            filter_usable_downloads(read_downloads(spark, data_dir)), lines
        )
    )
    differences = _compare_bodies(pairs.filter("may_be_same"), lines)
    verdict = (
        when(col("previous_id").isNull(), "first")
        .when(~col("may_be_same") | col("lines_differ"), "changed")
        .when(col("lines_differ").isNull(), "identical")
        .otherwise("reordered")
    )
    return pairs.join(differences, "download_id", "left").select(
        "download_id", "previous_id", "n_lines", verdict.alias("verdict")
    )


def _pair_with_previous_download(downloads: DataFrame, lines: DataFrame) -> DataFrame:
    body_stats = lines.groupBy("download_id").agg(
        count("*").alias("n_lines"), bit_xor(xxhash64("line_text")).alias("checksum")
    )
    downloads_with_stats = downloads.join(body_stats, "download_id", "left").fillna(
        0, ["n_lines", "checksum"]
    )
    fingerprint = struct("header_line", "n_lines", "checksum")
    download_info = struct("download_id", fingerprint.alias("outline"))
    fetch_date = date_of(col("fetched_at"))
    return with_previous_value(
        downloads_with_stats, "file_name", recency_key(), fetch_date, download_info
    ).select(
        "download_id",
        col("previous.download_id").alias("previous_id"),
        "n_lines",
        (fingerprint == col("previous.outline")).alias("may_be_same"),
    )


def _compare_bodies(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per differing pair. ``lines_differ`` is false if only line order changed."""
    pair_sides = pairs.select(
        col("download_id").alias("pair_id"),
        expr("stack(2, download_id, 1, previous_id, -1) AS (download_id, balance)"),
    )
    numbered_lines = with_row_numbers(
        semi_join(lines, pair_sides, "download_id"), "download_id", "line_no"
    )
    net_count = F.sum("balance").alias("balance")
    # Equal lines at the same position sum to zero in the first aggregation, moved lines in the second.
    return (
        join_lookup(numbered_lines, pair_sides, "download_id", "line_no")
        .groupBy("pair_id", "position", "line_text")
        .agg(net_count)
        .filter(col("balance") != 0)
        .groupBy("pair_id", "line_text")
        .agg(net_count)
        .groupBy(col("pair_id").alias("download_id"))
        .agg(bool_or(col("balance") != 0).alias("lines_differ"))
    )
