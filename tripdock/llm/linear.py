"""Logistic regression over hashed text features, trained with FTRL on the executors.

Examples are partitioned into shards of bounded size. Each task fits one shard, and Spark averages
the nonzero weights (parameter mixing, Mann et al., NIPS 2009).
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from tripdock.llm.sparse import Ftrl, SparseRows, margins_to_probabilities
from tripdock.llm.tasks import apply_text_udf, text_chunks
from tripdock.partitions import map_partitions

MAX_EXAMPLES = 30_000
# Cap the model size to bound the data collected to the driver and broadcast.
MAX_WEIGHTS = 1 << 25

_SHARD_BYTES = 8 << 20
_SHARD_ROWS = 20_000
_STRIPES = 1024
_PASSES = 3
_MIN_UPDATES = 4000

Vectorizer = Callable[[Sequence[bytes]], SparseRows]


@dataclass(frozen=True)
class LinearModel:
    """A sparse linear model storing only ``features`` with nonzero ``weights``.

    ``weights`` has one column per output. A single output is the log-odds of label 1. Multiple
    outputs are the logits of labels 0, 1, 2 and so on.
    """

    vectorize: Vectorizer
    n_features: int
    features: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def margins(self, texts: Sequence[bytes]) -> np.ndarray:
        return self.vectorize(texts).dot(self._dense).astype(np.float64) + self.bias

    def column(
        self,
        spark: SparkSession,
        postprocess: Callable[[np.ndarray], Sequence],
        return_type: str,
    ) -> Column:
        """Score ``text`` and apply ``postprocess`` to the margins, as SQL type ``return_type``."""
        model = spark.sparkContext.broadcast(self)
        return apply_text_udf(
            spark,
            lambda texts: postprocess(model.value.margins(texts)),
            "text",
            return_type,
        )

    def probability(self, spark: SparkSession) -> Column:
        """Return the probability of label 1 for each row's ``text``. Requires a single output."""
        return self.column(
            spark, lambda margins: margins_to_probabilities(margins)[:, 0], "double"
        )

    @cached_property
    def _dense(self) -> np.ndarray:
        dense = np.zeros((self.n_features, len(self.bias)), np.float32)
        dense[self.features] = self.weights
        return dense


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` (CRC-32 of its string form). False if null."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int,
    order_by: Column | None = None,
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents as ``doc_id``, ``text`` and ``label``.

    Takes the first rows by ``order_by``, an expression over ``doc_id`` and ``label`` that defaults
    to the id hash. Null ids and null labels are dropped. Duplicate ids are reduced to one example
    with the minimum text and minimum label.
    """
    order_by = xxhash64("doc_id") if order_by is None else order_by
    valid_labels = labels.select("doc_id", "label").dropna()
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label")
    )
    sampled_labels = deduplicated_labels.orderBy(order_by, "doc_id").limit(max_examples)
    texts = docs.select(
        "doc_id", coalesce(col("text").cast("string"), lit("")).alias("text")
    )
    examples = texts.join(broadcast(sampled_labels), "doc_id")
    return examples.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and a binary ``label``: 0 for zero or false, null for null, otherwise 1."""
    return labels.select(
        "doc_id", col(label_col).cast("boolean").cast("int").alias("label")
    )


def document_frequencies(
    docs: DataFrame, vectorize: Vectorizer, n_features: int
) -> np.ndarray:
    """Count documents per feature, summing per-partition counts by stripe (feature range)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        counts = np.zeros(n_features, np.int32)
        for batch in batches:
            for _, texts in text_chunks(batch["text"]):
                np.add.at(counts, vectorize(texts).features, np.int32(1))
        stripes = counts.reshape(_STRIPES, -1)
        nonzero_stripes = np.flatnonzero(stripes.any(axis=1))
        yield [nonzero_stripes, [stripes[stripe] for stripe in nonzero_stripes]]

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        sums = defaultdict(lambda: np.zeros(n_features // _STRIPES))
        for batch in batches:
            for stripe, counts in zip(
                batch["stripe"].to_pylist(), batch["counts"], strict=True
            ):
                sums[stripe] += counts.values.to_numpy()
        yield [list(sums), [total.astype(np.float32) for total in sums.values()]]

    partial_counts = map_partitions(
        docs.select("text"), count_partition, "stripe int, counts array<int>"
    )
    total_counts = map_partitions(
        partial_counts.repartition("stripe"),
        merge_counts,
        "stripe int, counts array<float>",
    )
    frequencies = np.zeros((_STRIPES, n_features // _STRIPES), np.float32)
    for stripe, counts in zip(*total_counts.toArrow().columns, strict=True):
        frequencies[stripe.as_py()] = counts.values.to_numpy()
    return frequencies.ravel()


def fit(
    examples: DataFrame,
    vectorize: Vectorizer,
    n_features: int,
    n_outputs: int,
    ftrl: Ftrl,
) -> LinearModel:
    """Train on a materialized DataFrame of ``doc_id``, ``text`` and an integer ``label``.

    The result is independent of input partitioning. Empty input produces all-zero weights.
    """
    if n_features * n_outputs > MAX_WEIGHTS:
        raise ValueError(
            f"A model can tell at most {MAX_WEIGHTS // n_features} labels apart"
        )
    n_rows, n_bytes = examples.agg(count("*"), F.sum(octet_length("text"))).first()
    n_shards = math.ceil(max(1, n_rows / _SHARD_ROWS, (n_bytes or 0) / _SHARD_BYTES))
    targets = np.eye(max(2, n_outputs), dtype=np.float32)[:, -n_outputs:]

    def fit_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        shard = [
            (
                np.append(features, np.int32(n_features)),
                np.append(values, np.float32(1)),
                target,
            )
            for batch in batches
            for rows, texts in text_chunks(batch["text"])
            for (features, values), target in zip(
                vectorize(texts), targets[batch["label"][rows].to_numpy()], strict=True
            )
        ]
        updates = islice(cycle(shard), max(_PASSES * len(shard), _MIN_UPDATES))
        weights = ftrl.fit(updates, n_features + 1, n_outputs)
        features, outputs = np.nonzero(weights)
        yield [
            features,
            outputs,
            weights[features, outputs] * (len(shard) / max(1, n_rows)),
        ]

    shards = examples.repartition(n_shards, "doc_id").sortWithinPartitions(
        xxhash64("doc_id")
    )
    shard_weights = map_partitions(
        shards, fit_shard, "feature int, output int, weight double"
    )
    averaged_weights = (
        shard_weights.groupBy("feature", "output")
        .agg(F.sum("weight").cast("float"))
        .toArrow()
    )
    feature, output, weight = (column.to_numpy() for column in averaged_weights.columns)
    features, rows = np.unique(np.append(feature, n_features), return_inverse=True)
    weights = np.zeros((len(features), n_outputs), np.float32)
    weights[rows[:-1], output] = weight
    return LinearModel(vectorize, n_features, features[:-1], weights[:-1], weights[-1])
