"""Helpers for running vectorized code in Spark tasks on size-bounded chunks of text."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tripdock.llm.words import lengths_to_offsets, find_run_boundaries
from tripdock.partitions import map_partitions, ship_package

# Small enough that the arrays derived from a chunk fit in the CPU cache.
CHUNK_BYTES = 1 << 17


def text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (row slice, UTF-8 texts) chunks of about ``chunk_bytes``, never splitting a text."""
    texts = texts.cast(pa.large_binary())
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    for start, end in pairwise(
        find_run_boundaries(offsets[:-1] // chunk_bytes).tolist()
    ):
        yield slice(start, end), [text or b"" for text in texts[start:end].to_pylist()]


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[list[bytes]], Sequence],
    text: Column | str,
    return_type: str,
) -> Column:
    """Apply ``func`` as an Arrow UDF, producing one value of SQL type ``return_type`` per text."""
    ship_package(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def per_text(texts: pa.Array) -> pa.Array:
        results = [pa.array(func(chunk), arrow_type) for _, chunk in text_chunks(texts)]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return per_text(text)


def map_texts(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch, list[bytes]], list],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``transform`` to each chunk of rows and its ``text`` bytes to produce output columns."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for row_slice, texts in text_chunks(batch["text"], chunk_bytes):
                yield transform(batch[row_slice], texts)

    return map_partitions(df, process_partition, schema)


def map_files(
    files: DataFrame,
    n_files: int,
    transform: Callable[[dict], Iterable[list]],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to each row to produce column batches, with one task per file ``name``."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for file in batch.to_pylist():
                yield from transform(file)

    return map_partitions(
        files.repartitionByRange(max(1, n_files), "name"), process_partition, schema
    )
