"""Helpers for DataFrames that combine trips from multiple feeds."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tripdock.feeds import Feed


def normalize_trip_columns(df: DataFrame, feed: Feed) -> DataFrame:
    """Prepend a ``feed`` column and rename the time columns to ``pickup_at`` and ``dropoff_at``."""
    renamed_df = df.withColumnsRenamed(
        {feed.pickup_column: "pickup_at", feed.dropoff_column: "dropoff_at"}
    )
    return renamed_df.select(lit(feed.name).alias("feed"), "*")


def case_by_feed(feeds: Sequence[Feed], build_expr: Callable[[Feed], Column]) -> Column:
    """Select the feed-specific expression for each row based on its ``feed`` column."""
    return coalesce(
        *[when(col("feed") == feed.name, build_expr(feed)) for feed in feeds]
    )
