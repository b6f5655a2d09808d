"""Data skew tests on synthetic corpora where most rows share the same ID and text."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, expr, spark_partition_id

from tests.plans import get_query_plan
from tripdock.frames import materialize_to_parquet
from tripdock.llm.simhash import drop_near_duplicates
from tripdock.llm.substrings import remove_repeated_spans
from tripdock.llm.token_shards import write_token_shards
from tripdock.llm.tokenizer import default_tokenizer_file

N_COPIES, N_OTHERS, N_WORDS = 6000, 100, 120

# Make Spark plan these small tables as it would large ones.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture
def docs(spark, setting) -> DataFrame:
    for name, value in LARGE_TABLE_SETTINGS.items():
        setting(name, value)
    range_df = spark.range(0, N_OTHERS + N_COPIES, 1, 8)
    ids_df = range_df.selectExpr(f"IF(id < {N_OTHERS}, id, NULL) AS doc_id")
    words = expr(f"transform(sequence(1, {N_WORDS}), n -> hex(hash(doc_id, n)))")
    return materialize_to_parquet(ids_df.withColumn("text", array_join(words, " ")))


def test_remove_repeated_spans_distributes_duplicates_across_partitions(docs):
    result_df = remove_repeated_spans(docs).select(
        "doc_id", "n_removed", spark_partition_id()
    )
    rows = result_df.collect()
    assert len(rows) == N_OTHERS + N_COPIES
    assert all(n_removed == (doc_id is None) * N_WORDS for doc_id, n_removed, _ in rows)
    assert len({partition_id for doc_id, _, partition_id in rows if doc_id is None}) > 1


def test_drop_near_duplicates_keeps_one_copy_and_uses_partial_window_limit(docs):
    deduplicated_df = drop_near_duplicates(docs)
    doc_ids = [row.doc_id for row in deduplicated_df.collect()]
    assert sorted(doc_ids, key=str) == sorted([*range(N_OTHERS), None], key=str)
    assert "row_number(), 1, Partial" in get_query_plan(deduplicated_df)


def test_sharding_distributes_duplicates_and_preserves_order(docs, tmp_path):
    shards = write_token_shards(
        docs, str(tmp_path / "shards"), default_tokenizer_file()
    )
    assert shards.manifest.agg(F.max("n_documents")).first()[0] < N_COPIES
    sorted_rows = sorted(shards.documents().select("start", "doc_id").collect())
    assert [row.doc_id for row in sorted_rows] == [None] * N_COPIES + list(
        range(N_OTHERS)
    )
