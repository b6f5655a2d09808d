"""Helpers for reading corpus tables and joining results back to their documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from tripdock import storage
from tripdock.functions.sql_text import identifier

# The text hash distinguishes rows that share an id. The id spreads duplicate texts over partitions.
KEY_COLUMNS = ["key_id", "key_hash"]
KEY_SCHEMA = "key_id bigint, key_hash bigint"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    return spark.read.parquet(storage.join(data_dir, f"{name}.parquet"))


def pack_with_join_key(docs: DataFrame) -> DataFrame:
    """Add a non-null join key and pack all columns except ``text`` into the ``rest`` struct."""
    other_columns = [col(identifier(name)) for name in docs.columns if name != "text"]
    return docs.select(
        coalesce(col("doc_id").cast("bigint"), lit(0)).alias("key_id"),
        xxhash64("text").alias("key_hash"),
        col("text").cast("string"),
        struct(*other_columns).alias("rest"),
    )


def unpack_columns(
    df: DataFrame, columns: Sequence[str], **results: Column
) -> DataFrame:
    """Restore the packed ``columns`` and append ``results``, replacing columns of the same name."""
    restored = {
        name: col("text") if name == "text" else col("rest")[name]
        for name in columns
        if name.lower() not in results
    }
    return df.select(
        *(column.alias(name) for name, column in (restored | results).items())
    )


def protect_columns(docs: DataFrame) -> DataFrame:
    """Pack input columns so results cannot overwrite them. Restore with ``unpack_columns``."""
    return pack_with_join_key(docs).select(
        col("key_id").alias("doc_id"), "text", "rest"
    )


def aggregate_by_key(rows: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Aggregate to one row per key, for joining back to potentially skewed input.

    The key is emitted as an aggregate, so the planner doesn't reuse this shuffle for the join.
    Adaptive query execution can only split skewed partitions if the join has its own shuffles.
    """
    agg_exprs = (column.alias(name) for name, column in aggregates.items())
    return (
        rows.groupBy(col(key).alias("group"))
        .agg(F.min(key).alias(key), *agg_exprs)
        .drop("group")
    )


def aggregate_by_document(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Like ``aggregate_by_key``, but group by ``KEY_COLUMNS`` (rows with the same id and text)."""
    agg_exprs = (column.alias(name) for name, column in aggregates.items())
    return (
        rows.groupBy(struct(*KEY_COLUMNS).alias("key"))
        .agg(*agg_exprs)
        .select("key.*", *aggregates)
    )


def merge_spans_by_document(spans: DataFrame, **aggregates: Column) -> DataFrame:
    """Merge each document's ``start`` to ``end`` intervals into sorted, disjoint ``spans``.

    Starts and ends are sorted independently; a gap occurs where a start exceeds the previous end.
    """
    distinct_spans = collect_set(struct("start", "end"))
    boundaries = aggregate_by_document(
        spans,
        starts=sort_array(distinct_spans["start"]),
        ends=sort_array(distinct_spans["end"]),
        **aggregates,
    )
    starts = F.filter(
        "starts", lambda start, i: ~(start <= get("ends", i - 1)).eqNullSafe(True)
    )
    ends = F.filter(
        "ends", lambda end, i: ~(get("starts", i + 1) <= end).eqNullSafe(True)
    )
    merged = zip_with(
        starts, ends, lambda a, b: struct(a.alias("start"), b.alias("end"))
    )
    return boundaries.select(*KEY_COLUMNS, merged.alias("spans"), *aggregates)


def count_span_words(spans: Column) -> Column:
    """Count the words covered by an array of disjoint spans."""
    return aggregate(
        spans, lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )
