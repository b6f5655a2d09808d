"""Helpers for creating, combining and persisting DataFrames."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, broadcast, inline, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripdock import storage

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_CHARACTERS = 32 << 20


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from driver-side metadata, such as a file list.

    The rows are passed through Arrow, so reading them does not start Python workers.
    """
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def create_lookup_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a lookup DataFrame, with a broadcast hint if within the row and character limits."""
    frame = create_local_df(spark, rows, schema)
    n_characters = sum(
        len(cell) for row in rows for cell in row if isinstance(cell, str)
    )
    can_broadcast = (
        len(rows) <= MAX_BROADCAST_ROWS and n_characters <= MAX_BROADCAST_CHARACTERS
    )
    return broadcast(frame) if can_broadcast else frame


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def filter_without_pushdown(frame: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns while preventing predicate pushdown.

    The optimizer would push a regular filter below the projection, duplicating each column's
    expression for every reference to it.
    """
    return frame.select(inline(when(condition, array(struct("*")))))


def observe_metrics(
    frame: DataFrame, *aggregates: Column
) -> tuple[DataFrame, Callable[[], dict]]:
    """Attach named aggregates that are computed while the DataFrame is written.

    Returns the observed DataFrame and a function that retrieves the metrics after the write.
    """
    observation = Observation()

    @cache
    def get_metrics() -> dict:
        # Spark drops observed metrics upstream of an empty shuffle, so recompute them in that case.
        if observation._jo.getRow().size() == 0:
            return frame.agg(*aggregates).first().asDict()
        return observation.get

    return frame.observe(observation, *aggregates), get_metrics


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Blocks are recomputed after executor loss."""
    was_cached = frame.is_cached
    try:
        yield frame if was_cached else frame.persist()
    finally:
        if not was_cached:
            frame.unpersist()


def checkpoint_reliably(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so it survives executor loss."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(storage.shared_folder(frame.sparkSession))
    return frame.checkpoint()


def materialize_to_parquet(
    frame: DataFrame, parent_dir: str | None = None
) -> DataFrame:
    """Write a DataFrame to a new Parquet table, in the shared folder by default, and read it back.

    Unlike a checkpoint, this allows column pruning and gives the planner accurate size statistics.
    """
    spark = frame.sparkSession
    path = storage.join(
        parent_dir or storage.shared_folder(spark), f"table-{storage.unique_suffix()}"
    )
    frame.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(storage.escape_glob(path))
