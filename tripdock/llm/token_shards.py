"""Store a tokenized corpus as shards that support access, count and search without an index.

A shard is one zstd-compressed Arrow IPC file with a single row: the ids and lengths of its
documents, and the alphabet and bit planes of the wavelet matrix of their tokens. The ``manifest``
Parquet table in the same folder is written last and records each shard's offset in the corpus.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, lit, spark_partition_id, xxhash64

from tripdock import storage
from tripdock.errors import LoadError
from tripdock.frames import materialize_to_parquet
from tripdock.llm import files
from tripdock.llm.tasks import map_files, text_chunks
from tripdock.llm.tokenizer import ENCODING_CHUNK_BYTES, ID_TYPE, TextEncoder
from tripdock.llm.wavelet import BitPlane, WaveletMatrix
from tripdock.llm.words import lengths_to_offsets, find_run_boundaries
from tripdock.partitions import map_partitions

SHARD_TOKENS = 1 << 23

_TOKENS_PER_BATCH = 1 << 18
_SHARD_SCHEMA = pa.schema(
    {
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "alphabet": pa.list_(pa.uint32()),
        "planes": pa.list_(pa.large_binary()),
    }
)


@dataclass(frozen=True)
class Shard:
    """The contents of one shard file. Document ``d`` starts at matrix position ``offsets[d]``."""

    doc_ids: pa.Array
    offsets: np.ndarray
    matrix: WaveletMatrix

    @classmethod
    def read(cls, uri: str) -> Self:
        with files.open_file(uri) as stream:
            row = pa.ipc.open_file(stream.read()).get_batch(0)
        doc_ids, lengths, alphabet, packed = (column.values for column in row.columns)
        offsets = lengths_to_offsets(lengths.to_numpy())
        planes = [
            BitPlane(np.frombuffer(plane.as_buffer(), np.uint8)) for plane in packed
        ]
        return cls(
            doc_ids,
            offsets,
            WaveletMatrix(int(offsets[-1]), alphabet.to_numpy(), planes),
        )

    def write(self, uri: str) -> None:
        planes = [plane.packed.tobytes() for plane in self.matrix.planes]
        row = [
            [self.doc_ids],
            [np.diff(self.offsets)],
            [self.matrix.alphabet],
            [planes],
        ]
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with files.new_file(uri) as out, pa.ipc.new_file(
            out, _SHARD_SCHEMA, options=options
        ) as writer:
            writer.write_batch(pa.record_batch(row, schema=_SHARD_SCHEMA))


class TokenShards:
    """Reader for a folder of shards. Positions are zero-based token offsets in the whole corpus."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = storage.qualify(spark, folder)
        self.manifest = spark.read.parquet(
            storage.escape_glob(storage.join(folder, "manifest"))
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` (little-endian uint32)."""

        def decode(shard: Shard, start: int) -> Iterator[list]:
            tokens = shard.matrix.tokens().astype(ID_TYPE, copy=False)
            offsets = shard.offsets
            for first, end in pairwise(
                find_run_boundaries(offsets[:-1] // _TOKENS_PER_BATCH)
            ):
                doc_offsets = offsets[first : end + 1]
                token_ids = [tokens[a:b].tobytes() for a, b in pairwise(doc_offsets)]
                yield [
                    shard.doc_ids[first:end],
                    start + doc_offsets[:-1],
                    np.diff(doc_offsets),
                    token_ids,
                ]

        schema = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
        return self._map(self.manifest, decode, schema)

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return each in-range ``position`` and its ``token_id``, reading only matching shards."""
        targets = np.unique(np.array(positions, np.int64))
        start = col("start")
        end = col("start") + col("n_tokens")
        matching_shards = self.manifest.filter(
            exists(lit(targets), lambda p: (start <= p) & (p < end))
        )

        def read_tokens(shard: Shard, start: int) -> Iterator[list]:
            shard_targets = targets[
                (start <= targets) & (targets < start + shard.matrix.length)
            ]
            yield [shard_targets, shard.matrix.access(shard_targets - start)]

        return self._map(
            matching_shards, read_tokens, "position bigint, token_id bigint"
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return ``token_id`` and ``n_occurrences`` for each requested token."""
        unique_ids = sorted(set(token_ids))

        def count_tokens(shard: Shard, _: int) -> Iterator[list]:
            yield [unique_ids, [shard.matrix.count(token) for token in unique_ids]]

        shard_counts = self._map(
            self.manifest, count_tokens, "token_id bigint, n bigint"
        )
        return shard_counts.groupBy("token_id").agg(F.sum("n").alias("n_occurrences"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return each ``position`` of a token, with its ``doc_id`` and in-document ``offset``."""

        def locate(shard: Shard, start: int) -> Iterator[list]:
            positions = shard.matrix.occurrences(token_id)
            doc_indices = np.searchsorted(shard.offsets, positions, "right") - 1
            yield [
                start + positions,
                shard.doc_ids.take(doc_indices),
                positions - shard.offsets[doc_indices],
            ]

        return self._map(
            self.manifest, locate, "position bigint, doc_id bigint, offset bigint"
        )

    def _map(
        self,
        entries: DataFrame,
        func: Callable[[Shard, int], Iterable[list]],
        schema: str,
    ) -> DataFrame:
        folder = self.folder

        def process_shard(entry: dict) -> Iterable[list]:
            return func(Shard.read(storage.join(folder, entry["name"])), entry["start"])

        return map_files(entries, entries.count(), process_shard, schema)


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenShards:
    """Tokenize documents and write them to an empty folder in ascending id order.

    The texts are shuffled once, range-partitioned by id. A new shard starts after the document that
    reaches ``shard_tokens``, so even a very long document is never split. A null or empty text is
    encoded as just ``end_id``. Null ids sort first, and rows with duplicate ids are all stored,
    ordered by text hash. Other columns are ignored, and empty input produces no shards.
    """
    spark = docs.sparkSession
    folder = storage.qualify(spark, folder)
    if any(storage.list_entries(spark, folder)):
        raise LoadError(f"{folder} is not empty")
    encode = TextEncoder(spark, tokenizer_file, end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        partition_id = TaskContext.get().partitionId()
        encoded = (
            document
            for batch in batches
            for rows, texts in text_chunks(batch["text"], ENCODING_CHUNK_BYTES)
            for document in zip(
                batch["doc_id"][rows].to_pylist(), encode(texts), strict=True
            )
        )
        token_offset = 0
        for shard_index, shard in enumerate(_build_shards(encoded, shard_tokens)):
            name = f"shard-{partition_id:06d}-{shard_index:04d}.wm"
            shard.write(storage.join(folder, name))
            yield [
                [name],
                [partition_id],
                [token_offset],
                [shard.matrix.length],
                [len(shard.doc_ids)],
            ]
            token_offset += shard.matrix.length

    # The source partition id is a tiebreaker, so range partitioning can split identical rows.
    source_partition = spark_partition_id().alias("origin")
    texts = docs.select(
        col("doc_id").cast("bigint"), col("text").cast("string"), source_partition
    )
    sort_keys = [col("doc_id"), xxhash64("text"), col("origin")]
    sorted_docs = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    schema = "name string, part int, before bigint, n_tokens bigint, n_documents bigint"
    with storage.scratch_folder(spark) as scratch:
        shard_metadata = materialize_to_parquet(
            map_partitions(sorted_docs, write_partition, schema), scratch
        )
        _with_start_offsets(shard_metadata).write.parquet(
            storage.join(folder, "manifest")
        )
    return TokenShards(spark, folder)


def _build_shards(
    documents: Iterator[tuple[int | None, bytes]], shard_tokens: int
) -> Iterator[Shard]:
    while True:
        doc_ids, offsets, tokens = [], [0], bytearray()
        for doc_id, token_ids in documents:
            tokens += token_ids
            doc_ids.append(doc_id)
            offsets.append(len(tokens) // ID_TYPE.itemsize)
            if offsets[-1] >= shard_tokens:
                break
        if not doc_ids:
            return
        matrix = WaveletMatrix.of(np.frombuffer(tokens, ID_TYPE))
        yield Shard(pa.array(doc_ids, pa.int64()), np.array(offsets), matrix)


def _with_start_offsets(shards: DataFrame) -> DataFrame:
    """Add each shard's start offset. The global window only processes one total per partition."""
    totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    partition_offset = F.sum("total").over(Window.orderBy("part")) - col("total")
    start = (col("earlier") + col("before")).alias("start")
    joined = shards.join(
        totals.select("part", partition_offset.alias("earlier")), "part"
    )
    return joined.select("name", start, "n_tokens", "n_documents")
