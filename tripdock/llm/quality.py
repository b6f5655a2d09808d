"""Text quality classification using logistic regression over hashed word n-grams."""

import string
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from tripdock import storage
from tripdock.frames import materialize_to_parquet
from tripdock.llm.linear import (
    MAX_EXAMPLES,
    LinearModel,
    binary_labels,
    fit,
    sample_examples,
)
from tripdock.llm.sparse import Ftrl, SparseRows
from tripdock.llm.words import ALPHANUMERIC_OR_PUNCTUATION, WordBatch, mix64

QUALITY_THRESHOLD = 0.7
QUALITY_FTRL = Ftrl(alpha=2.0, beta=0.1, l1=0.05, l2=0.01)

_FEATURE_BITS = 20
_BYTE_CLASSES = sum(
    np.isin(np.arange(256), list(chars.encode())) * np.uint64(class_id)
    for class_id, chars in enumerate(
        (string.ascii_uppercase, string.digits, string.punctuation), 1
    )
)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    ftrl: Ftrl = QUALITY_FTRL,
) -> LinearModel:
    """Train a quality classifier on at most ``max_examples`` documents labelled 0 or 1.

    See ``sample_examples`` for null and duplicate handling. With no training examples, every text
    scores 0.5.
    """
    sample = sample_examples(docs, binary_labels(labels, label_column), max_examples)
    with storage.scratch_folder(docs.sparkSession) as scratch:
        return fit(
            materialize_to_parquet(sample, scratch),
            word_gram_shares,
            1 << _FEATURE_BITS,
            1,
            ftrl,
        )


def score_quality(docs: DataFrame, model: LinearModel) -> DataFrame:
    """Add a ``score`` from 0 (low quality) to 1 (high quality) in one pass, without a shuffle.

    Each row is scored only on its full text. Null or empty text is scored by the model's bias.
    """
    return docs.withColumn("score", model.probability(docs.sparkSession))


def drop_low_quality(
    docs: DataFrame, model: LinearModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep rows scoring at least ``threshold``, unchanged. A model without weights keeps all rows."""
    if not len(model.features):
        return docs
    return docs.filter(model.probability(docs.sparkSession) >= threshold)


def word_gram_shares(texts: Sequence[bytes]) -> SparseRows:
    """Compute square-root relative frequencies of word 1-2-grams and word-shape 1-3-grams.

    Case is preserved and consecutive punctuation counts as one word. Shape features generalize to
    unseen words.
    """
    words = WordBatch(texts, ALPHANUMERIC_OR_PUNCTUATION)
    hashes = words.hashes
    shapes = _word_shape_features(words)
    row_ids = words.owners
    bigrams = words.run_starts(2)
    trigrams = words.run_starts(3)
    ngrams = [
        (row_ids, hashes),
        (row_ids[bigrams], hashes[bigrams] * 3 + hashes[bigrams + 1]),
        (row_ids, shapes),
        (row_ids[bigrams], shapes[bigrams] << 8 | shapes[bigrams + 1]),
        (
            row_ids[trigrams],
            shapes[trigrams] << 16 | shapes[trigrams + 1] << 8 | shapes[trigrams + 2],
        ),
    ]
    occurrences = (
        (rows, mix64(ngram) >> (64 - _FEATURE_BITS)) for rows, ngram in ngrams
    )
    counts = SparseRows.counting(occurrences, len(texts))
    return counts.with_values(np.sqrt(counts.values)).normalized()


def _word_shape_features(words: WordBatch) -> np.ndarray:
    """Encode each word's first and last byte classes, plus line-start and adjacent-repeat flags."""
    data = np.frombuffer(words.data, np.uint8)
    is_repeat = np.zeros(len(words), np.uint64)
    is_repeat[1:] = (words.hashes[1:] == words.hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    is_line_start = (data[words.starts - 1] == ord("\n")).astype(np.uint64)
    first_class = _BYTE_CLASSES[data[words.starts]]
    last_class = _BYTE_CLASSES[data[words.ends - 1]]
    return 1 << 6 | is_repeat << 5 | is_line_start << 4 | first_class << 2 | last_class
