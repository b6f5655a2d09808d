"""Toxicity classification using sparse logistic regression over hashed n-grams and skip-grams.

A few words can make a long text toxic, so features are not normalized by text length. Counts are
clipped to a small maximum, which distinguishes repeated abuse from a single use of an ambiguous
word. For training, features are scaled by their log-count ratios (Wang and Manning, ACL 2012),
which lets the L1 penalty select discriminative features from few examples.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripdock import storage
from tripdock.frames import materialize_to_parquet
from tripdock.llm.linear import (
    MAX_EXAMPLES,
    LinearModel,
    binary_labels,
    document_frequencies,
    fit,
    sample_examples,
)
from tripdock.llm.sparse import Ftrl, SparseRows
from tripdock.llm.words import ALPHANUMERIC, WordBatch, byte_lanes, mix64

TOXICITY_THRESHOLD = 0.5
TOXICITY_FTRL = Ftrl(alpha=1.0, beta=1.0, l1=3.0, l2=0.1)

# Words and word pairs get separate hash spaces, so the many pairs never collide with words.
_HASH_BITS = 21
_N_FEATURES = 2 << _HASH_BITS
_STEM_BYTES = (4, 5, 6, 7)
_MAX_SKIP_DISTANCE = 2
_SATURATED_COUNT = 3
_MIN_TOXIC_EXAMPLES = 3
_PRIOR = 2


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    ftrl: Ftrl = TOXICITY_FTRL,
) -> LinearModel:
    """Train on the texts of at most ``max_examples`` documents labeled 0 or 1 in ``labels``.

    See ``sample_examples`` for null and duplicate handling. With no examples, all texts score 0.5.
    """
    spark = docs.sparkSession
    sample = sample_examples(docs, binary_labels(labels, label_column), max_examples)
    with storage.scratch_folder(spark) as scratch:
        examples = materialize_to_parquet(sample, scratch)
        ratios = _compute_log_count_ratios(examples)
        vectorize_scaled = partial(
            _scaled_ngram_features, spark.sparkContext.broadcast(ratios)
        )
        model = fit(examples, vectorize_scaled, _N_FEATURES, 1, ftrl)
    count_weights = model.weights * ratios[model.features, None]
    return replace(model, vectorize=gram_counts, weights=count_weights)


def score_toxicity(docs: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``score``, from 0 (non-toxic) to 1 (toxic), in one pass without a shuffle.

    Each row is scored independently on its full text. A null or empty text gets the model's bias.
    """
    return docs.withColumn("score", model.probability(docs.sparkSession))


def gram_counts(texts: Sequence[bytes]) -> SparseRows:
    """Return clipped counts of words, stems, bigrams and skip-grams that skip one or two words.

    A stem is a word's first few bytes, so that inflected forms share a feature.
    """
    words = WordBatch([text.lower() for text in texts], ALPHANUMERIC)
    hashes, text_indices = words.hashes, words.owners
    occurrences = [(text_indices, hashes >> (64 - _HASH_BITS))]
    for n_bytes in _STEM_BYTES:
        long_words = np.flatnonzero(words.ends - words.starts > n_bytes)
        stems = byte_lanes(words.data)[words.starts[long_words]] << (64 - 8 * n_bytes)
        occurrences.append(
            (text_indices[long_words], mix64(stems) >> (64 - _HASH_BITS))
        )
    for skip in range(_MAX_SKIP_DISTANCE + 1):
        starts = words.run_starts(skip + 2)
        pair_hashes = mix64(
            hashes[starts] * (5 if skip else 3) + hashes[starts + skip + 1]
        )
        occurrences.append(
            (text_indices[starts], pair_hashes >> (64 - _HASH_BITS) | 1 << _HASH_BITS)
        )
    counts = SparseRows.counting(occurrences, len(texts))
    return counts.with_values(counts.values.clip(max=_SATURATED_COUNT))


def _scaled_ngram_features(ratios: Broadcast, texts: Sequence[bytes]) -> SparseRows:
    counts = gram_counts(texts)
    return counts.with_values(
        counts.values * ratios.value[counts.features]
    ).without_zeros()


def _compute_log_count_ratios(examples: DataFrame) -> np.ndarray:
    """Return each feature's toxic to non-toxic log-count ratio, or 0 if rare or negative."""
    nontoxic_freq, toxic_freq = (
        document_frequencies(
            examples.filter(col("label") == label), gram_counts, _N_FEATURES
        )
        for label in (0, 1)
    )
    toxic_share = (toxic_freq.sum() + 1) / (toxic_freq.sum() + nontoxic_freq.sum() + 2)
    ratios = np.zeros(_N_FEATURES, np.float32)
    eligible = np.flatnonzero(toxic_freq >= _MIN_TOXIC_EXAMPLES)
    odds = (toxic_freq[eligible] / toxic_share + _PRIOR) / (
        nontoxic_freq[eligible] / (1 - toxic_share) + _PRIOR
    )
    ratios[eligible] = np.log(odds).clip(min=0)
    return ratios
