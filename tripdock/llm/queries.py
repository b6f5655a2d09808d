"""Queries that run each operator over a full corpus, returning digests instead of large values.

A corpus directory holds the Parquet tables ``documents`` (``doc_id``, ``text``, ``lang``),
``labels`` (``doc_id``, ``quality``, ``toxic``) and ``benchmark`` (``item_id``, ``text``). Each
classifier holds out one fold of ids from training, so its accuracy can be measured from the output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from tripdock import storage
from tripdock.llm.corpus import read_table
from tripdock.llm.decontamination import mark_contamination
from tripdock.llm.language import identify_language, train_language_model
from tripdock.llm.linear import LinearModel, in_fold
from tripdock.llm.packing import chunk_documents, pack_pieces
from tripdock.llm.quality import QUALITY_THRESHOLD, score_quality, train_quality_model
from tripdock.llm.simhash import group_near_duplicates
from tripdock.llm.substrings import remove_repeated_spans
from tripdock.llm.token_shards import write_token_shards
from tripdock.llm.tokenizer import default_tokenizer_file
from tripdock.llm.toxicity import (
    TOXICITY_THRESHOLD,
    score_toxicity,
    train_toxicity_model,
)

# (number of folds, held-out fold)
QUALITY_FOLD = (4, 2)
TOXICITY_FOLD = (5, 0)
LANGUAGE_FOLD = (4, 2)


def sharded_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token shards and read back each document's position and checksum."""
    shard_dir = storage.new_temp_folder(spark, "shards")
    shards = write_token_shards(
        _read_texts(spark, data_dir), shard_dir, default_tokenizer_file(), end_id=0
    )
    return shards.documents().select("doc_id", "start", "n_tokens", _ids_crc32())


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap and a digest of the matching item ids."""
    marked = mark_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's checksum and position in a training sequence."""
    chunks = chunk_documents(
        _read_texts(spark, data_dir), default_tokenizer_file(), end_id=1
    )
    return pack_pieces(
        chunks.select("doc_id", "start", "length", _ids_crc32(), "doc_tokens")
    )


def quality_model(spark: SparkSession, data_dir: str) -> LinearModel:
    """Train the quality classifier on the corpus labels, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*QUALITY_FOLD))
    return train_quality_model(_read_texts(spark, data_dir), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    scored = score_quality(_read_texts(spark, data_dir), quality_model(spark, data_dir))
    return _select_predictions(scored, in_fold(*QUALITY_FOLD), QUALITY_THRESHOLD)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and near-duplicate group."""
    groups = group_near_duplicates(_read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    docs = _read_texts(spark, data_dir)
    held_out = in_fold(*TOXICITY_FOLD)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(
        score_toxicity(docs, model), held_out, TOXICITY_THRESHOLD
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability."""
    held_out = in_fold(*LANGUAGE_FOLD)
    model = train_language_model(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = identify_language(_read_texts(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def unrepeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans and return per-document word counts and a digest of the remainder."""
    deduplicated = remove_repeated_spans(_read_texts(spark, data_dir))
    normalized_text = regexp_replace(
        coalesce("text", lit("")), r"\s(?:\s+|(?<! ))", " "
    )
    kept_sha256 = sha2(trim(normalized_text), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", kept_sha256)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _ids_crc32() -> Column:
    return crc32("token_ids").alias("ids_crc32")


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
