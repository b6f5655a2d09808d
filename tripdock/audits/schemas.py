"""Schema inference and drift audits based on a full scan of each file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    format_string,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from tripdock.feeds import TAXI_FEEDS, YELLOW, Feed
from tripdock.frames import union_all
from tripdock.functions.cells import (
    TIMESTAMP,
    TYPES_WITHOUT_TIMES,
    common_type,
    is_compatible_type,
)
from tripdock.functions.csv_lines import parse_header_names
from tripdock.functions.text import ascii_upper
from tripdock.operators.downloads import parse_download_records, filter_usable_downloads
from tripdock.operators.inference import classify_cells, aggregate_cell_kinds
from tripdock.operators.selection import top_n_by_id
from tripdock.operators.trips import case_by_feed
from tripdock.sources.data_folder import (
    read_download_lines,
    read_downloads,
    read_records,
)


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value count and inferred type of every column in each usable download."""
    return _profile_download_columns(spark, data_dir).select(
        "download_id",
        "column_no",
        "column_name",
        coalesce("n_values", lit(0)).alias("n_values"),
        common_type("kinds").alias("data_type"),
    )


def merge_feed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the schemas of each feed's downloads into one compatible schema.

    ``drifts`` is true if a column's inferred type differs between downloads that have values in it.
    """
    type_mask = bit_or("kinds").alias("kinds")
    per_download_type = when(col("kinds").isNotNull(), common_type("kinds"))
    return (
        _profile_download_columns(spark, data_dir)
        .groupBy("feed", "column_name", "download_id")
        .agg(type_mask)
        .groupBy("feed", "column_name")
        .agg(
            type_mask,
            count("*").alias("n_downloads"),
            (~F.min(per_download_type).eqNullSafe(F.max(per_download_type))).alias(
                "drifts"
            ),
        )
        .withColumn("data_type", common_type("kinds"))
        .select("feed", "column_name", "data_type", "n_downloads", "drifts")
    )


def infer_table_ddl(
    spark: SparkSession, data_dir: str, feed: Feed = YELLOW
) -> DataFrame:
    """Generate a ``CREATE TABLE`` statement from the inferred schema of each monthly file.

    Every load parses the feed's two timestamp columns, so their type is declared, not inferred.
    """
    inferred_columns = [name for name in feed.columns if name not in feed.time_columns]
    type_stats = aggregate_cell_kinds(
        read_records(spark, data_dir, feed), array(*inferred_columns), ["file_name"]
    )
    data_type = ascii_upper(common_type("kinds", TYPES_WITHOUT_TIMES))
    indexed_type = struct("column_no", data_type.alias("type"))
    column_definitions = ", ".join(
        f"{name} {'%s' if name in inferred_columns else TIMESTAMP.upper()}"
        for name in feed.columns
    )
    table_name = feed.table_name.column_of(
        feed.file_name.leading_period(col("file_name"))
    )
    types = [col("types")[index] for index in range(len(inferred_columns))]
    return (
        type_stats.filter(feed.file_name.matches(col("file_name")))
        .groupBy(table_name.alias("table_name"))
        .agg(sort_array(collect_list(indexed_type))["type"].alias("types"))
        .select(
            "table_name",
            format_string(
                f"CREATE TABLE %s ({column_definitions})", "table_name", *types
            ).alias("ddl"),
        )
    )


def sample_schema_check(
    spark: SparkSession, data_dir: str, sample_size: int = 100
) -> DataFrame:
    """Validate the types inferred from a file's first records against the full file.

    Returns one row per taxi feed, file and column with ``sample_type``, ``full_type``,
    ``n_conflicts`` (the number of cells incompatible with ``sample_type``) and
    ``first_conflict_id`` (the lowest conflicting record ID).
    """
    records = union_all(
        read_records(spark, data_dir, feed)
        .withColumn("feed", lit(feed.name))
        .select("feed", "file_name", "record_id", array(*feed.columns).alias("cells"))
        for feed in TAXI_FEEDS
    )
    file_keys = ["feed", "file_name"]
    column_keys = ["feed", "file_name", "column_no"]
    sample = top_n_by_id(records, file_keys, "record_id", sample_size)
    sample_types = aggregate_cell_kinds(sample, col("cells"), file_keys).select(
        *column_keys, common_type("kinds").alias("sample_type")
    )
    type_counts = (
        classify_cells(records, col("cells"), [*file_keys, "record_id"])
        .groupBy(*column_keys, "kind")
        .agg(count("*").alias("n_cells"), F.min("record_id").alias("first_id"))
    )
    is_conflict = ~is_compatible_type("sample_type", "kind")
    column_names = case_by_feed(TAXI_FEEDS, lambda feed: lit(feed.columns))
    return (
        type_counts.join(sample_types, column_keys)
        .groupBy(*column_keys, "sample_type")
        .agg(
            bit_or("kind").alias("kinds"),
            F.sum(when(is_conflict, col("n_cells")).otherwise(0)).alias("n_conflicts"),
            F.min(when(is_conflict, col("first_id"))).alias("first_conflict_id"),
        )
        .select(
            *file_keys,
            element_at(column_names, col("column_no").cast("int")).alias("column_name"),
            "sample_type",
            common_type("kinds").alias("full_type"),
            "n_conflicts",
            "first_conflict_id",
        )
    )


def _profile_download_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per usable download and header column, with type statistics if it has cells."""
    usable_downloads = filter_usable_downloads(read_downloads(spark, data_dir))
    records = parse_download_records(
        read_download_lines(spark, data_dir), usable_downloads
    )
    type_stats = aggregate_cell_kinds(records, col("cells"), ["download_id"])
    header_columns = posexplode(parse_header_names(col("header_line"))).alias(
        "position", "column_name"
    )
    return (
        usable_downloads.select("download_id", "feed", header_columns)
        .withColumn("column_no", (col("position") + 1).cast("bigint"))
        .join(type_stats, ["download_id", "column_no"], "left")
    )
