"""Document fingerprinting with context-triggered piecewise hashing (Kornblum, DFRWS 2006).

A rolling hash of the last seven bytes determines chunk boundaries, so an edit changes only the
chunks it touches. Each chunk contributes one signature character. The fingerprint format is
``block size:signature:signature at twice the block size``.
"""

import string
from bisect import bisect_left
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    ceil,
    exists,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    sequence,
    split_part,
    struct,
    transform,
    when,
)
from xxhash import xxh3_64_intdigest

from tripdock.llm.tasks import apply_text_udf
from tripdock.llm.words import byte_lanes

_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
_CONTEXT_BYTES = 7
# The low byte is zero, so the eighth byte of each 64-bit lane does not affect the product.
_ROLLING_MULTIPLIER = np.uint64(0x3779B97F4A7C1500)
_MIN_BLOCK_SIZE = 3
_PIECES = 64
_MIN_COMMON_SUBSTRING_LENGTH = 4


def piecewise_hash(spark: SparkSession, text: Column | str) -> Column:
    """Fingerprint the full text. Null is treated as empty text and yields empty signatures."""

    def compute_fingerprints(texts: Sequence[bytes]) -> list[str]:
        return [_fingerprint(text) for text in texts]

    return apply_text_udf(spark, compute_fingerprints, text, "string")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column computed only from each row's text, without a shuffle."""
    return docs.withColumn("fingerprint", piecewise_hash(docs.sparkSession, "text"))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Score two fingerprints from 0 (unrelated) to 1 (identical), or null if either is null.

    Signatures with the same block size are compared by edit distance, and the best score is used.
    Fingerprints whose block sizes differ by more than a factor of two have no such pair and score 0.
    """
    (left_size, left_fine, left_coarse), (right_size, right_fine, right_coarse) = (
        _parse_fingerprint(left),
        _parse_fingerprint(right),
    )
    best_score = greatest(
        _signature_similarity(left_fine, right_fine),
        _signature_similarity(left_coarse, right_coarse),
    )
    return (
        when(left == right, 1.0)
        .when(left_size == right_size, best_score)
        .when(
            left_size == 2 * right_size, _signature_similarity(left_fine, right_coarse)
        )
        .when(
            2 * left_size == right_size, _signature_similarity(left_coarse, right_fine)
        )
        .when(left != right, 0.0)
    )


def _parse_fingerprint(fingerprint: Column) -> tuple[Column, Column, Column]:
    block_size, fine, coarse = (
        split_part(fingerprint, lit(":"), lit(n)) for n in (1, 2, 3)
    )
    return block_size.cast("bigint"), fine, coarse


def _signature_similarity(left: Column, right: Column) -> Column:
    """Return 1 minus the normalized edit distance.

    To exclude chance matches, signatures without a long enough common substring score 0.
    """

    def score_pair(pair: Column) -> Column:
        first = pair["first"]
        second = pair["second"]
        min_match = pair["run"]
        starts = sequence(lit(1), length(first) - min_match + 1)
        has_match = (min_match > 0) & exists(
            starts, lambda pos: second.contains(first.substr(pos, min_match))
        )
        distance = levenshtein(first, second) / greatest(length(first), length(second))
        return when(has_match, 1 - distance).otherwise(0.0)

    third_of_shorter = ceil(least(length(left), length(right)) / 3).cast("int")
    min_match = least(lit(_MIN_COMMON_SUBSTRING_LENGTH), third_of_shorter)
    # Wrap the signatures in an array so they are evaluated once, not once per start position.
    pair = struct(left.alias("first"), right.alias("second"), min_match.alias("run"))
    return transform(array(pair), score_pair)[0]


def _fingerprint(text: bytes) -> str:
    block_size = _MIN_BLOCK_SIZE
    while block_size * _PIECES < len(text):
        block_size *= 2
    rolling_hashes = (
        byte_lanes(b" " * (_CONTEXT_BYTES - 1) + text + b" ") * _ROLLING_MULTIPLIER
    )
    return f"{block_size}:{_signature(text, rolling_hashes, block_size)}:{_signature(text, rolling_hashes, 2 * block_size)}"


def _signature(text: bytes, rolling_hashes: np.ndarray, block_size: int) -> str:
    """Hash each chunk to one character. About one position in ``block_size`` triggers a boundary.

    Chunk sizes are bounded between a quarter of a block and four blocks, so repetitive text,
    which triggers at every position or none, still gets a signature of useful length.
    """
    triggers = (np.flatnonzero(rolling_hashes < 2**64 // block_size) + 1).tolist() + [
        len(text) + block_size
    ]
    characters = []
    start = 0
    min_size = block_size // 4 + 1
    max_size = 4 * block_size
    while start < len(text):
        end = min(triggers[bisect_left(triggers, start + min_size)], start + max_size)
        characters.append(
            _ALPHABET[xxh3_64_intdigest(text[start:end]) % len(_ALPHABET)]
        )
        start = end
    return "".join(characters)
