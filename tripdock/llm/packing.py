"""Shortest-pack-first packing of tokenized documents into training sequences (Krell et al., 2021).

The packing plan is built from the length histogram alone, so its size depends on the sequence
length rather than the corpus size. Chunks are then assigned to slots by rank within each length.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tripdock.frames import create_lookup_df, materialize_to_parquet
from tripdock.functions.sql_text import identifier
from tripdock.llm.tasks import map_texts
from tripdock.llm.tokenizer import ENCODING_CHUNK_BYTES, ID_TYPE, TextEncoder

SEQUENCE_TOKENS = 2048

# The layout of a sequence: (chunk length, chunk count) pairs in descending order of length.
Pattern = tuple[tuple[int, int], ...]

_SLOT_SCHEMA = (
    "length bigint, first_rank bigint, n_ranks bigint, "
    "per_sequence bigint, first_sequence bigint, first_offset bigint"
)


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 1,
) -> DataFrame:
    """Tokenize documents, splitting those over ``capacity`` into full chunks and a remainder.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``token_ids`` (little-endian
    32-bit ids). Null or empty text yields one chunk containing only ``end_id``. Each row is chunked
    independently, even if its id is null or duplicated. Other columns are ignored.
    """
    encode = TextEncoder(docs.sparkSession, tokenizer_file, end_id)
    bytes_per_token = ID_TYPE.itemsize

    def tokenize_and_chunk(batch: pa.RecordBatch, texts: list[bytes]) -> list:
        chunks = []
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(texts), strict=True):
            doc_tokens = len(ids) // bytes_per_token
            for start in range(0, doc_tokens, capacity):
                chunk = ids[
                    start * bytes_per_token : (start + capacity) * bytes_per_token
                ]
                chunks.append(
                    (doc_id, start, len(chunk) // bytes_per_token, doc_tokens, chunk)
                )
        return list(zip(*chunks, strict=True))

    texts = docs.select("doc_id", col("text").cast("string"))
    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary"
    return map_texts(texts, tokenize_and_chunk, schema, ENCODING_CHUNK_BYTES)


def pack_pieces(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0 and filled without gaps. Chunks of equal length, including
    duplicate rows, get distinct positions in no guaranteed order. A null or out-of-range length
    raises ``ValueError``. The chunks are materialized once and shuffled once, with each length
    salted across all partitions.
    """
    spark = chunks.sparkSession
    payload_columns = [
        name for name in chunks.columns if name.lower() not in ("sequence_id", "offset")
    ]
    numbered = materialize_to_parquet(
        chunks.select(
            when(col("length").between(1, capacity), col("length")).alias("length"),
            monotonically_increasing_id().alias("number"),
            struct(*map(identifier, payload_columns)).alias("piece"),
        )
    )
    histogram = dict(numbered.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    slots = create_lookup_df(
        spark, list(_generate_slots(plan_patterns(histogram, capacity))), _SLOT_SCHEMA
    )

    slot_rank = col("rank") - col("first_rank")
    assigned = (
        _with_rank(numbered)
        .join(slots, "length")
        .filter((slot_rank >= 0) & (slot_rank < col("n_ranks")))
    )
    sequence_id = col("first_sequence") + call_function(
        "div", slot_rank, col("per_sequence")
    )
    offset = col("first_offset") + slot_rank % col("per_sequence") * col("length")
    return assigned.select(
        "piece.*", sequence_id.alias("sequence_id"), offset.alias("offset")
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Aggregate packed chunks into ``doc_ids``, ``lengths`` and ``token_ids`` per sequence.

    Token ids are padded to ``capacity`` unless the token count is a power of two.
    """
    chunks = sort_array(collect_list(struct("offset", "doc_id", "length", "token_ids")))
    n_tokens = F.sum("length")
    token_ids = aggregate(
        chunks["token_ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    n_bytes = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(capacity) * ID_TYPE.itemsize
    )
    padding = lit(pad_id.to_bytes(ID_TYPE.itemsize, "little"))
    return packed.groupBy("sequence_id").agg(
        chunks["doc_id"].alias("doc_ids"),
        chunks["length"].alias("lengths"),
        rpad(token_ids, n_bytes.cast("int"), padding).alias("token_ids"),
    )


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> dict[Pattern, int]:
    """Compute the number of sequences per packing pattern from a histogram of chunk lengths.

    Lengths are assigned longest first, always to the currently shortest packs. Identical packs
    share one heap entry with a count, and each length adds at most two entries.
    """
    packs: list[tuple[int, Pattern, int]] = []
    for length in sorted(histogram, reverse=True):
        remaining = histogram[length]
        while remaining and packs and packs[0][0] + length <= capacity:
            used_tokens, pattern, count = heapq.heappop(packs)
            n_assigned = min(count, remaining)
            heapq.heappush(
                packs,
                (used_tokens + length, _extend_pattern(pattern, length), n_assigned),
            )
            if count > n_assigned:
                heapq.heappush(packs, (used_tokens, pattern, count - n_assigned))
            remaining -= n_assigned
        # No existing pack fits the remaining chunks, so fill each new pack before opening another.
        n_full_packs, remainder = divmod(remaining, capacity // length)
        for n_chunks, count in ((capacity // length, n_full_packs), (remainder, 1)):
            if n_chunks and count:
                heapq.heappush(packs, (length * n_chunks, ((length, n_chunks),), count))
    patterns = Counter()
    for _, pattern, count in sorted(packs, reverse=True):
        patterns[pattern] += count
    return dict(patterns)


def _extend_pattern(pattern: Pattern, length: int) -> Pattern:
    last_length, n_chunks = pattern[-1]
    return (
        (*pattern[:-1], (length, n_chunks + 1))
        if last_length == length
        else (*pattern, (length, 1))
    )


def _generate_slots(patterns: Mapping[Pattern, int]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and starting position for each length in each pattern."""
    next_rank, first_sequence = Counter(), 0
    for pattern, count in patterns.items():
        offset = 0
        for length, n_chunks in pattern:
            yield length, next_rank[
                length
            ], n_chunks * count, n_chunks, first_sequence, offset
            next_rank[length] += n_chunks * count
            offset += length * n_chunks
        first_sequence += count


def _with_rank(numbered: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` per length: the salt bucket's offset plus the rank within it."""
    n_buckets = int(numbered.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = numbered.withColumn("lane", pmod(xxhash64("number"), lit(n_buckets)))
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    buckets = (
        salted.groupBy("length", "lane").count().withColumn("earlier", bucket_offset)
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy("length", "lane").orderBy("number")) - 1
    )
    return salted.join(buckets, ["length", "lane"]).withColumn(
        "rank", col("earlier") + rank_in_bucket
    )
