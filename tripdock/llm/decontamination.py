"""Detect benchmark contamination in training data by winnowing (Schleimer et al., SIGMOD 2003).

Each window's fingerprint is its word n-gram with the minimum hash. Texts that share a full window
also share its fingerprint, so a join on fingerprints finds every shared window. Each candidate
pair is then extended word by word in both directions to measure the length of the match.

A common phrase can be a fingerprint of thousands of items and a third of the corpus. For these hot
keys, the join key also includes the hash of each enclosing window, which limits join fan-out to
texts that actually share a window.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    bit_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    lit,
    regexp_extract_all,
    reverse,
    sequence,
    shiftright,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tripdock import storage
from tripdock.frames import materialize_to_parquet
from tripdock.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    pack_with_join_key,
    protect_columns,
    merge_spans_by_document,
    unpack_columns,
    count_span_words,
)
from tripdock.llm.tasks import map_texts, apply_text_udf
from tripdock.llm.words import ALPHANUMERIC, WordBatch

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
MAX_JOIN_FANOUT = 16

_FINGERPRINT_KEY = ["window", "fingerprint"]
_FINGERPRINT_SCHEMA = (
    "window int, fingerprint bigint, position int, before binary, onward binary"
)
_FILTER_BITS_PER_FINGERPRINT = 1024
_MAX_FILTER_BITS = 1 << 28


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
    max_partners: int = MAX_JOIN_FANOUT,
) -> DataFrame:
    """Annotate each document with its overlap with a ``benchmark`` of ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Items
    are split into sliding windows of ``window_size`` words; a shorter item forms a single window,
    and an item without words has none. Adds ``n_words``, ``hit_spans`` (word ranges covered by
    matching windows), ``n_hit`` (the word count of those spans), ``item_ids`` (sorted strings) and
    ``contaminated`` (at least one word and at least ``threshold_percent`` percent of words match).

    Null or empty text has no words and is never contaminated. Each row is evaluated on its own
    text, regardless of id. Items with the same id count as one; items with a null id produce
    matches but are omitted from ``item_ids``. An empty benchmark flags no documents. Fingerprints
    that occur more than ``max_partners`` times in the benchmark are treated as hot keys, which
    does not affect the result.
    """
    corpus = pack_with_join_key(docs)
    with_counts = corpus.withColumn(
        "n_words", apply_text_udf(docs.sparkSession, _count, "text", "bigint")
    )
    spans = coalesce("spans", array())
    n_words = col("n_words")
    n_hit = count_span_words(spans)
    return unpack_columns(
        with_counts.join(
            _find_matches(corpus, benchmark, window_size, max_partners),
            KEY_COLUMNS,
            "left",
        ),
        docs.columns,
        n_words=n_words,
        hit_spans=spans,
        n_hit=n_hit,
        item_ids=coalesce("item_ids", array()),
        contaminated=(n_hit > 0) & (100 * n_hit >= threshold_percent * n_words),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Drop the rows flagged by ``mark_contamination`` and return the rest unchanged."""
    marked = mark_contamination(
        protect_columns(docs), benchmark, window_size, threshold_percent
    )
    return unpack_columns(marked.filter(~col("contaminated")), docs.columns)


def _find_matches(
    corpus: DataFrame, benchmark: DataFrame, window_size: int, max_partners: int
) -> DataFrame:
    """Return ``spans`` and ``item_ids`` for each document that contains a benchmark window."""
    n_backward = _common_prefix_length(
        reverse(_split_words("doc.before")), reverse(_split_words("item.before"))
    )
    n_forward = _common_prefix_length(
        _split_words("doc.onward"), _split_words("item.onward")
    )
    bounds = {"start": col("position") - n_backward, "end": col("position") + n_forward}
    with storage.scratch_folder(corpus.sparkSession) as scratch_dir:
        item_fingerprints = materialize_to_parquet(
            _item_fingerprints(benchmark, window_size), scratch_dir
        )
        flagged_keys = item_fingerprints.groupBy(*_FINGERPRINT_KEY).agg(
            (count("*") > max_partners).alias("is_stock")
        )
        hot_keys = materialize_to_parquet(flagged_keys.filter("is_stock"), scratch_dir)
        doc_fingerprints = _add_context_hash(
            _document_fingerprints(corpus, item_fingerprints), hot_keys
        ).alias("doc")
        pairs = doc_fingerprints.join(
            _add_context_hash(item_fingerprints, hot_keys).alias("item"),
            [*_FINGERPRINT_KEY, "around"],
        )
        matches = pairs.withColumns(bounds).filter(
            col("end") - col("start") >= col("window")
        )
        return materialize_to_parquet(
            merge_spans_by_document(
                matches, item_ids=sort_array(collect_set("item_id"))
            )
        )


def _add_context_hash(fingerprints: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Add ``around``: hot keys explode to one row per enclosing window hash; other keys get 0."""
    words = col("words")
    window_size = col("window")
    starts = sequence(lit(1), F.size(words) - window_size + 1)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, window_size))
    )
    context = when(
        col("is_stock"), concat(_split_words("before"), _split_words("onward"))
    )
    context_hash = explode(when(col("is_stock"), hashes).otherwise(array(lit(0))))
    with_words = fingerprints.join(hot_keys, _FINGERPRINT_KEY, "left").withColumn(
        "words", context
    )
    return with_words.select(*fingerprints.columns, context_hash.alias("around"))


def _item_fingerprints(benchmark: DataFrame, window_size: int) -> DataFrame:
    def fingerprint_batch(batch: pa.RecordBatch, texts: list[bytes]) -> list:
        words = _tokenize(texts)
        window_sizes = np.diff(words.bounds).clip(1, window_size)
        rows = []
        for size in np.unique(window_sizes).tolist():
            positions, hashes = _fingerprints(words, size)
            matches_size = window_sizes[words.owners[positions]] == size
            rows += _with_context(
                words, size, positions[matches_size], hashes[matches_size]
            )
        return _to_keyed_columns(batch.select(["item_id"]), rows)

    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    fingerprints = map_texts(
        items, fingerprint_batch, f"item_id string, {_FINGERPRINT_SCHEMA}"
    )
    return fingerprints.drop("position").distinct()


def _document_fingerprints(
    corpus: DataFrame, item_fingerprints: DataFrame
) -> DataFrame:
    """Compute corpus fingerprints, prefiltered by a broadcast bitmap of benchmark fingerprints.

    The bitmap is capped at 32 MiB. If it saturates, false positives only add input to the join.
    """
    counts_by_window = dict(item_fingerprints.groupBy("window").count().collect())
    target_bits = _FILTER_BITS_PER_FINGERPRINT * max(1, sum(counts_by_window.values()))
    mask = min(1 << target_bits.bit_length(), _MAX_FILTER_BITS) - 1
    bit_filter = corpus.sparkSession.sparkContext.broadcast(
        _build_bit_filter(item_fingerprints, mask)
    )

    def fingerprint_batch(batch: pa.RecordBatch, texts: list[bytes]) -> list:
        words, rows = _tokenize(texts), []
        for size in counts_by_window:
            positions, hashes = _fingerprints(words, size)
            is_candidate = (
                bit_filter.value[(hashes & mask) >> 6] >> (hashes & 63)
            ) & 1 == 1
            rows += _with_context(
                words, size, positions[is_candidate], hashes[is_candidate]
            )
        return _to_keyed_columns(batch.select(KEY_COLUMNS), rows)

    return map_texts(
        corpus.select(*KEY_COLUMNS, "text"),
        fingerprint_batch,
        f"{KEY_SCHEMA}, {_FINGERPRINT_SCHEMA}",
    )


def _build_bit_filter(fingerprints: DataFrame, mask: int) -> np.ndarray:
    slot = shiftright(col("fingerprint").bitwiseAND(mask), 6).alias("slot")
    bit = expr("shiftleft(1L, int(fingerprint & 63))")
    nonzero_slots = fingerprints.groupBy(slot).agg(bit_or(bit).alias("bits")).toArrow()
    bitmap = np.zeros((mask >> 6) + 1, np.int64)
    bitmap[nonzero_slots["slot"].to_numpy()] = nonzero_slots["bits"].to_numpy()
    return bitmap


def _tokenize(texts: Sequence[bytes]) -> WordBatch:
    return WordBatch([text.lower() for text in texts], ALPHANUMERIC)


def _count(texts: Sequence[bytes]) -> np.ndarray:
    return np.diff(WordBatch(texts, ALPHANUMERIC).bounds)


def _ngram_size(window_size: int) -> int:
    return (window_size + 1) // 2


def _fingerprints(words: WordBatch, window_size: int) -> tuple[np.ndarray, np.ndarray]:
    _, min_positions = words.winnow(window_size, _ngram_size(window_size))
    positions = min_positions.compress(np.diff(min_positions, prepend=-1) != 0)
    return positions, words.run_hashes(positions, _ngram_size(window_size)).view(
        np.int64
    )


def _with_context(
    words: WordBatch, window_size: int, positions: np.ndarray, hashes: np.ndarray
) -> list:
    """Build a row per fingerprint with its text index and the words of all enclosing windows."""
    rows = []
    for position, fingerprint in zip(positions.tolist(), hashes.tolist(), strict=True):
        text_index = words.owners[position]
        start, end = words.bounds[text_index : text_index + 2]
        n_preceding = min(window_size - _ngram_size(window_size), position - start)
        left_context = words.excerpt(position - n_preceding, n_preceding)
        right_context = words.excerpt(position, min(window_size, end - position))
        rows.append(
            (
                text_index,
                window_size,
                fingerprint,
                position - start,
                left_context,
                right_context,
            )
        )
    return rows


def _to_keyed_columns(keys: pa.RecordBatch, rows: list[tuple]) -> list:
    text_indices, *columns = zip(*rows, strict=True) if rows else [()] * 6
    return [*keys.take(pa.array(text_indices, pa.int64())).columns, *columns]


def _split_words(column_name: str) -> Column:
    word_pattern = lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return regexp_extract_all(col(column_name).cast("string"), word_pattern, 0)


def _common_prefix_length(left: Column, right: Column) -> Column:
    is_equal = zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    return array_position(array_append(is_equal, False), False).cast("int") - 1
