"""Row selection: filters, previews, top N per group and per-group sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    xxhash64,
)

from tripdock.frames import create_lookup_df

MAX_LISTED_KEYS = 1_000
MAX_CHOSEN_IDS = 100_000
GROUP_SALT_BUCKETS = 256


def exclude_values(rows: DataFrame, column: str, values: Sequence[object]) -> DataFrame:
    """Drop rows whose ``column`` is in ``values``. Excluding any value also drops nulls."""
    for value in values:
        rows = rows.filter(col(column) != value)
    return rows


def semi_join(rows: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose join key exists in ``right_df``.

    A small key set becomes a filter that is pushed down to the scan; a large one uses a join.
    """
    keys_df = right_df.select(key).distinct()
    collected_keys = keys_df.take(MAX_LISTED_KEYS + 1)
    if len(collected_keys) > MAX_LISTED_KEYS:
        return rows.join(keys_df, key, "left_semi").select(*rows.columns)
    return rows.filter(col(key).isin([row[key] for row in collected_keys]))


def shape(rows: DataFrame) -> DataFrame:
    """Return one row with ``n_rows`` (including duplicates and all-null rows) and ``n_columns``."""
    n_columns = lit(len(rows.columns)).cast("bigint")
    return rows.agg(count("*").alias("n_rows"), n_columns.alias("n_columns"))


def preview(
    rows: DataFrame, limit: int = 10, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return up to ``limit`` rows, numbered in ``row_no``. A limit of 0 returns only the schema.

    With ``order_by`` the result is deterministic: the remaining columns break ties and nulls sort
    last. Each task keeps only its local top rows. Without it, arbitrary rows are returned and the
    scan stops early.
    """
    sort_columns = [*order_by, *(name for name in rows.columns if name not in order_by)]
    if order_by:
        sort_order = [asc_nulls_last(name) for name in sort_columns]
        limited_df = rows.orderBy(*sort_order).limit(limit)
    else:
        sort_order = [monotonically_increasing_id()]
        limited_df = rows.limit(limit)
    row_no = row_number().over(Window.orderBy(*sort_order)).cast("bigint")
    return limited_df.select(row_no.alias("row_no"), "*")


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return each group's top ``limit`` rows, numbered in ``row_no``. Requires a total ordering.

    Groups are salted and ranked per bucket first, so only each bucket's top rows reach the task
    that does the final ranking.
    """

    def keep_top_n(df: DataFrame, *partition_by: str) -> DataFrame:
        row_no = row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
        return df.withColumn("row_no", row_no).filter(col("row_no") <= limit)

    salted_df = rows.withColumn(
        "group_slice", spark_partition_id() % GROUP_SALT_BUCKETS
    )
    candidates_df = keep_top_n(salted_df, *keys, "group_slice").drop(
        "group_slice", "row_no"
    )
    return keep_top_n(candidates_df, *keys).withColumn(
        "row_no", col("row_no").cast("bigint")
    )


def top_n_by_id(
    rows: DataFrame,
    keys: Sequence[str],
    id_column: str,
    limit: int,
    rank: Column | None = None,
) -> DataFrame:
    """Apply ``top_n_per_group`` to wide rows, ordered by a unique id or a ``rank`` derived from it.

    Only the ids are sorted. If few enough are selected, they are broadcast and joined to a second
    scan to fetch the full rows. Otherwise, this falls back to ranking the full rows.
    """
    join_keys = [*keys, id_column]
    sort_order = [id_column] if rank is None else [rank, id_column]
    top_ids_df = top_n_per_group(rows.select(join_keys), keys, sort_order, limit)
    collected_ids = top_ids_df.take(MAX_CHOSEN_IDS + 1)
    if len(collected_ids) > MAX_CHOSEN_IDS:
        return top_n_per_group(rows, keys, sort_order, limit)
    lookup_df = create_lookup_df(rows.sparkSession, collected_ids, top_ids_df.schema)
    return rows.join(lookup_df, join_keys).select(*rows.columns, "row_no")


def sample_per_group(
    rows: DataFrame, keys: Sequence[str], id_column: str, size: int, seed: int = 0
) -> DataFrame:
    """Uniformly sample ``size`` rows per group. The result depends only on the ids and the seed."""
    id_hash = xxhash64(lit(seed), id_column)
    return top_n_by_id(rows, keys, id_column, size, rank=id_hash).drop("row_no")
