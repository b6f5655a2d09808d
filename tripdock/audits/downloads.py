"""Download audits that determine which files can be loaded and which must be fetched again."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from tripdock.feeds import ALL_FEEDS
from tripdock.functions.csv_lines import parse_header_names
from tripdock.functions.periods import first_day, period_of
from tripdock.operators.downloads import (
    is_csv_response,
    is_malformed,
    validate_lines,
    recency_key,
    filter_usable_downloads,
    with_feed_and_period,
    with_line_counts,
)
from tripdock.operators.trips import case_by_feed
from tripdock.sources.data_folder import read_download_lines, read_downloads


def download_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a validation status for each download, flagging error pages and corrupt files.

    ``n_records`` and ``n_malformed`` are null for failed, misnamed or non-CSV downloads.
    """
    downloads_df = read_downloads(spark, data_dir)
    counts_df = (
        validate_lines(
            read_download_lines(spark, data_dir), filter_usable_downloads(downloads_df)
        )
        .groupBy("download_id")
        .agg(
            count_if(col("defect").isNull()).alias("n_records"),
            count_if(is_malformed()).alias("n_malformed"),
        )
    )
    reject_reason = (
        when(col("http_status").isNull(), "no_response")
        .when(col("http_status") != 200, "http_error")
        .when(col("feed").isNull(), "bad_name")
        .when(~is_csv_response(), "not_csv")
    )
    content_status = (
        when(col("n_malformed") > 0, "damaged")
        .when(col("n_records") == 0, "empty")
        .otherwise("ok")
    )
    count_columns = ["n_records", "n_malformed"]
    return (
        with_feed_and_period(downloads_df)
        .join(counts_df, "download_id", "left")
        .fillna(0, count_columns)
        .select(
            "download_id",
            coalesce(reject_reason, content_status).alias("verdict"),
            *[
                when(reject_reason.isNull(), col(name)).alias(name)
                for name in count_columns
            ],
        )
    )


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, added and reordered columns in each usable download against its feed schema.

    Case, quotes, spaces and a byte-order mark don't count as drift.
    """
    actual = array_distinct(parse_header_names(col("header_line")))
    expected = case_by_feed(ALL_FEEDS, lambda feed: lit(feed.columns))
    is_reordered = array_intersect(actual, expected) != array_intersect(
        expected, actual
    )
    usable_df = filter_usable_downloads(read_downloads(spark, data_dir))
    return with_line_counts(usable_df, read_download_lines(spark, data_dir)).select(
        "download_id",
        sort_array(array_except(expected, actual)).alias("missing_columns"),
        sort_array(array_except(actual, expected)).alias("added_columns"),
        is_reordered.alias("reordered"),
        "n_lines",
    )


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each month as delivered, empty, failed or never fetched, to plan a backfill.

    Each feed's range runs from its earliest attempted month through the latest of any feed.
    """
    latest_csv_id = F.max(when(is_csv_response(), recency_key()))["download_id"]
    attempts_df = (
        with_feed_and_period(read_downloads(spark, data_dir))
        .filter(col("feed").isNotNull())
        .groupBy("feed", "period")
        .agg(count("*").alias("n_attempts"), latest_csv_id.alias("download_id"))
    )
    lines_df = read_download_lines(spark, data_dir).filter(col("line_text") != "")
    status = (
        when(col("n_attempts") == 0, "never_fetched")
        .when(col("download_id").isNull(), "failed")
        .when(col("n_lines") == 0, "empty")
        .otherwise("delivered")
    )
    months_df = _expected_months(attempts_df).join(
        attempts_df, ["feed", "period"], "left"
    )
    return with_line_counts(months_df.fillna(0, ["n_attempts"]), lines_df).select(
        "feed", "period", "n_attempts", "n_lines", status.alias("verdict")
    )


def _expected_months(attempts_df: DataFrame) -> DataFrame:
    feed_ranges_df = attempts_df.groupBy("feed").agg(
        F.min("period").alias("first_period"), F.max("period").alias("last_period")
    )
    # The collected list has only one entry per feed.
    bounds_df = feed_ranges_df.agg(
        collect_list(struct("feed", "first_period")).alias("feeds"),
        F.max("last_period").alias("last_period"),
    )
    start_month = first_day(col("first_period"))
    end_month = first_day(col("last_period"))
    months = sequence(start_month, end_month, expr("INTERVAL 1 MONTH"))
    return (
        bounds_df.select(inline("feeds"), "last_period")
        .select("feed", explode(months).alias("month"))
        .select("feed", period_of(col("month")).alias("period"))
    )
