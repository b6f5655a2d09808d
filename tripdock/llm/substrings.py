"""Removing long runs of words that occur more than once, by relative Lempel-Ziv parsing.

Parsing every document against every reference block would be quadratic, so blocks are formed by
content. The *anchor* of a window is its word gram of least hash, and a *passage* is a stretch of a
document whose windows share an anchor. Equal windows have equal anchors, so the block that holds
all passages of an anchor is the only one in which those can have a factor of a whole window.

Only hashes are shuffled until it is known which anchors repeat. Equal passages are parsed once.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_list, count, struct
from xxhash import xxh3_128_digest

from tripdock import storage
from tripdock.frames import materialize_to_parquet
from tripdock.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    aggregate_by_document,
    pack_with_join_key,
    protect_columns,
    merge_spans_by_document,
    aggregate_by_key,
    unpack_columns,
    count_span_words,
)
from tripdock.llm.reference_block import ReferenceBlock
from tripdock.llm.tasks import map_texts
from tripdock.llm.words import NON_SPACE, WordBatch, concat_ranges, find_run_boundaries
from tripdock.partitions import map_partitions

WINDOW_WORDS = 35
BLOCK_PASSAGES = 1024

# Passages count as equal if the 64-bit hashes of their anchors and of all their words are.
_PASSAGE_KEY = ["anchor", "digest"]
_PASSAGE_SCHEMA = "anchor bigint, digest bigint"


def remove_repeated_spans(
    docs: DataFrame, window: int = WINDOW_WORDS, block_passages: int = BLOCK_PASSAGES
) -> DataFrame:
    """Cut from each ``text`` every run of ``window`` words that also starts anywhere else.

    Words are separated by ASCII white space and compared as they are. All occurrences go, also
    those within one document; the rest keeps its layout. The new columns are ``n_words`` (before
    the cuts), ``removed_spans`` (ranges of words) and ``n_removed``.

    A null or empty text has no words and stays as it is, like any text shorter than a window.
    Every row is a document whatever its id, so a repeated row is a repeat of its whole text.
    ``block_passages`` bounds the memory of a task and never changes the result.
    """
    corpus = pack_with_join_key(docs)
    # Every join reads all columns of the corpus, so that they share a single shuffle of it.
    marked = corpus.join(
        _find_repeated_spans(corpus, window, block_passages), KEY_COLUMNS, "left"
    )
    marked = marked.withColumn("spans", coalesce("spans", array()))
    carried = marked.select("rest", "spans").schema.toNullable().toDDL()
    cut = map_texts(marked, _remove_spans, f"text string, n_words bigint, {carried}")
    spans = col("spans")
    return unpack_columns(
        cut,
        docs.columns,
        n_words=col("n_words"),
        removed_spans=spans,
        n_removed=count_span_words(spans),
    )


def drop_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """As ``remove_repeated_spans``, without new columns and the rows that lose every word."""
    cut = remove_repeated_spans(protect_columns(docs), window)
    emptied = (col("n_removed") > 0) & (col("n_removed") == col("n_words"))
    return unpack_columns(cut.filter(~emptied), docs.columns)


def _find_repeated_spans(
    corpus: DataFrame, window: int, block_passages: int
) -> DataFrame:
    shared = _passages_of_repeated_anchors(corpus, window)
    sample = F.min(struct(*KEY_COLUMNS, "first", "n_words")).alias("sample")
    distinct = shared.groupBy(*_PASSAGE_KEY).agg(count("*").alias("copies"), sample)
    distinct = materialize_to_parquet(
        distinct.select(*_PASSAGE_KEY, "copies", "sample.*")
    )
    crowded = aggregate_by_key(distinct, "anchor", n=count("*")).filter(
        col("n") > block_passages
    )
    crowded = materialize_to_parquet(crowded.select("anchor"))

    in_blocks = _with_words(distinct.join(crowded, "anchor", "anti"), corpus)
    found = _parse_blocks(in_blocks, window, block_passages)
    if not crowded.isEmpty():
        too_many = _with_words(distinct.join(crowded, "anchor", "semi"), corpus)
        found = found.unionByName(_match_windows(too_many, window))
    start, end = ((col("first") + col(edge)).alias(edge) for edge in ("start", "end"))
    return merge_spans_by_document(
        shared.join(found, _PASSAGE_KEY).select(*KEY_COLUMNS, start, end)
    )


def _passages_of_repeated_anchors(corpus: DataFrame, window: int) -> DataFrame:
    schema = f"{KEY_SCHEMA}, {_PASSAGE_SCHEMA}, first int, n_words int, n_anchors int"
    with storage.scratch_folder(corpus.sparkSession) as scratch:
        split = map_texts(
            corpus.select(*KEY_COLUMNS, "text"),
            partial(_split_passages, window),
            schema,
        )
        passages = materialize_to_parquet(split, scratch)
        repeated = aggregate_by_key(passages, "anchor", n=F.sum("n_anchors")).filter(
            col("n") > 1
        )
        return materialize_to_parquet(
            passages.drop("n_anchors").join(repeated, "anchor", "semi")
        )


def _split_passages(window: int, rows: pa.RecordBatch, texts: list[bytes]) -> list:
    """Each passage's key and place, and whether its anchor stands in it once or more often."""
    gram = max(1, window // 4)
    words = WordBatch(texts, NON_SPACE)
    windows, chosen = words.winnow(window, gram)
    anchors = words.run_hashes(chosen, gram)
    owners = words.owners[windows]
    # A periodic text keeps its anchor for ever, and is cut so that passages stay short.
    run_lengths = np.diff(find_run_boundaries(anchors, owners))
    place_in_run = concat_ranges(np.zeros_like(run_lengths), run_lengths)
    heads = np.flatnonzero(place_in_run % (window - gram + 1) == 0)
    n_windows = np.diff(heads, append=len(windows))
    firsts = windows[heads]
    n_words = n_windows + window - 1
    owners = owners[heads]
    return [
        *rows.select(KEY_COLUMNS).take(owners).columns,
        anchors[heads].view(np.int64),
        words.run_hashes(firsts, n_words).view(np.int64),
        firsts - words.bounds[owners],
        n_words,
        1 + (chosen[heads] != chosen[heads + n_windows - 1]),
    ]


def _with_words(passages: DataFrame, corpus: DataFrame) -> DataFrame:
    """Fetch the ``words`` of distinct passages from the documents named in their keys.

    Each passage comes out once, however many rows share the key of its document.
    """

    def excerpts(rows: pa.RecordBatch, texts: list[bytes]) -> list:
        wanted = rows["wanted"].flatten()
        owners = rows["wanted"].value_parent_indices()
        *described, firsts, lengths = wanted.flatten()
        words = [text.split() for text in texts]
        places = zip(
            owners.to_pylist(), firsts.to_pylist(), lengths.to_pylist(), strict=True
        )
        return [
            *described,
            [b" ".join(words[row][at : at + n]) for row, at, n in places],
        ]

    wanted = collect_list(struct(*_PASSAGE_KEY, "copies", "first", "n_words"))
    holders = corpus.join(aggregate_by_document(passages, wanted=wanted), KEY_COLUMNS)
    schema = f"{_PASSAGE_SCHEMA}, copies bigint, words binary"
    return map_texts(holders, excerpts, schema).distinct()


def _parse_blocks(passages: DataFrame, window: int, block_passages: int) -> DataFrame:
    """The range from ``start`` to ``end`` that long factors cover in each passage that has any."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for block in _blocks(batches, block_passages):
            index = ReferenceBlock(block["words"], block["copies"].to_numpy() > 1)
            found, starts, ends = index.duplicate_spans(window)
            yield [*block.select(_PASSAGE_KEY).take(found).columns, starts, ends]

    by_anchor = passages.repartition("anchor").sortWithinPartitions("anchor")
    return map_partitions(by_anchor, parse, f"{_PASSAGE_SCHEMA}, start int, end int")


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Rows sorted by anchor, about ``size`` at a time, with no anchor in two blocks."""
    unfinished = []
    for batch in batches:
        rows = pa.concat_batches([*unfinished, batch])
        heads = find_run_boundaries(rows["anchor"].to_numpy())
        cuts = heads[find_run_boundaries(heads[:-1] // size)].tolist()
        blocks = [rows[first:end] for first, end in pairwise(cuts)]
        yield from blocks[:-1]
        unfinished = blocks[-1:]
    yield from unfinished


def _match_windows(passages: DataFrame, window: int) -> DataFrame:
    """As ``_parse_blocks``, for anchors that have more distinct passages than a block holds.

    These are cut down to single windows, each of which is a factor exactly if it occurs twice.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            found = [
                (row, start, xxh3_128_digest(b" ".join(words[start : start + window])))
                for row, words in enumerate(
                    map(bytes.split, batch["words"].to_pylist())
                )
                for start in range(len(words) - window + 1)
            ]
            rows, starts, hashes = zip(*found, strict=True)
            yield [
                *batch.drop_columns("words").take(list(rows)).columns,
                starts,
                hashes,
            ]

    schema = f"{_PASSAGE_SCHEMA}, copies bigint, start int, content binary"
    windows = map_partitions(passages.repartition(*_PASSAGE_KEY), split, schema)
    repeated = aggregate_by_key(windows, "content", n=F.sum("copies")).filter(
        col("n") > 1
    )
    factors = windows.join(repeated, "content", "semi").groupBy(*_PASSAGE_KEY)
    return factors.agg(
        F.min("start").alias("start"), (F.max("start") + window).alias("end")
    )


def _remove_spans(rows: pa.RecordBatch, texts: list[bytes]) -> list:
    """Each text without its spans and the white space that follows them."""
    words = WordBatch(texts, NON_SPACE)
    kept = []
    text_start = 1
    for text, spans, (first, end) in zip(
        texts, rows["spans"].to_pylist(), pairwise(words.bounds)
    ):
        edges = np.append(words.starts[first:end] - text_start, len(text))
        cuts = [
            0,
            *(edges[span[edge]] for span in spans for edge in ("start", "end")),
            len(text),
        ]
        kept.append(
            b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True))
        )
        text_start += len(text) + 1
    nulls = rows["text"].is_null().to_numpy(zero_copy_only=False)
    cut = pa.array(kept, pa.binary(), mask=nulls).view(pa.string())
    return [cut, np.diff(words.bounds), rows["rest"], rows["spans"]]
