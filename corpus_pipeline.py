"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is a corpus directory as
described in ``tripdock.llm.queries``. Every stage except the last preserves its input columns,
regardless of their names. All stages return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from tripdock import storage
from tripdock.frames import materialize_to_parquet
from tripdock.llm.corpus import read_table
from tripdock.llm.decontamination import drop_contaminated
from tripdock.llm.packing import chunk_documents, pack_pieces
from tripdock.llm.quality import drop_low_quality
from tripdock.llm.queries import quality_model
from tripdock.llm.simhash import drop_near_duplicates
from tripdock.llm.substrings import drop_repeated_spans
from tripdock.llm.tokenizer import default_tokenizer_file


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``.

    Only the text is scored, with null treated as empty. If there are no labels, all rows are kept.
    """
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each cluster of near-duplicates.

    Identical rows share a cluster, as do all texts with no words. Null IDs sort last.
    """
    return drop_near_duplicates(docs)


def deduplicate_substrings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans, drop documents that lose every word, and recompute ``n_chars``.

    Null and empty texts are kept. Rows are compared by text only, regardless of ID.
    """
    deduplicated_df = drop_repeated_spans(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    n_chars = coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars")
    return deduplicated_df.withColumn("n_chars", n_chars)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated with text from the benchmark in ``sf_dir``.

    Only the text is checked. Null and empty texts are never considered contaminated.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its ``token_ids``, sequence ID and offset.

    Every row is packed regardless of ID. Null or empty text yields only the end-of-document token.
    """
    chunks_df = chunk_documents(docs, default_tokenizer_file())
    checksum = crc32("token_ids").alias("ids_crc32")
    metadata_columns = ["doc_id", "start", "length", checksum, "doc_tokens"]
    return pack_pieces(chunks_df).select(
        *metadata_columns, "sequence_id", "offset", "token_ids"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_substrings),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with storage.scratch_folder(spark) as scratch_dir:
        for _, stage in cleaning_stages:
            docs = materialize_to_parquet(stage(spark, docs, sf_dir), scratch_dir)
        return materialize_to_parquet(final_stage(spark, docs, sf_dir))
