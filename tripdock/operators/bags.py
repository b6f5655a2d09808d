"""Multiset comparison and duplicate detection for rows without a key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit


def bag_difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct row whose count differs, with ``n_before`` and ``n_after``.

    The comparison is null-safe. Rows are partially aggregated before the single shuffle, so
    heavily duplicated rows don't cause skew.
    """
    tagged = before.withColumn("is_after", lit(False)).unionByName(
        after.withColumn("is_after", lit(True))
    )
    return (
        tagged.groupBy(*before.columns)
        .agg(
            count_if(~col("is_after")).alias("n_before"),
            count_if("is_after").alias("n_after"),
        )
        .filter(col("n_before") != col("n_after"))
    )


def find_duplicates(
    df: DataFrame, columns: Sequence[str], source_column: str
) -> DataFrame:
    """Return each duplicated combination of ``columns``, with its row count (``n_copies``) and
    its number of distinct ``source_column`` values (``n_origins``)."""
    source_counts = df.groupBy(*columns, source_column).agg(
        count("*").alias("n_copies")
    )
    return (
        source_counts.groupBy(*columns)
        .agg(F.sum("n_copies").alias("n_copies"), count("*").alias("n_origins"))
        .filter(col("n_copies") > 1)
    )
