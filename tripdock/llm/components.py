"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from tripdock.frames import materialize_to_parquet
from tripdock.llm.corpus import aggregate_by_key


def component_roots(edges: DataFrame, scratch_dir: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node of its connected component.

    Edges have endpoints ``high`` and ``low``, with ``high > low``. The number of steps is
    logarithmic in component size. Each step is materialized under ``scratch_dir``, which also
    backs the result. Neighbours are aggregated map-side and never collected into adjacency lists.
    """
    edges = materialize_to_parquet(edges.select("high", "low").distinct(), scratch_dir)
    while not _has_converged(edges):
        edges = materialize_to_parquet(
            _small_star(materialize_to_parquet(_large_star(edges), scratch_dir)),
            scratch_dir,
        )
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = aggregate_by_key(
        edges, "high", least=F.min("low")
    ).withColumnRenamed("high", "low")
    return edges.join(min_neighbours, "low", "left").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    joined = edges.join(aggregate_by_key(edges, "high", least=F.min("low")), "high")
    high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("least").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return nodes.filter((col("is_high") == 1) & (col("n") > 1)).count() == 0
