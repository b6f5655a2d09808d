"""Near-duplicate detection using SimHash and a meet-in-the-middle neighbour search.

Two fingerprints within a given Hamming distance share a variant within half that distance of each.
Every distinct fingerprint emits the variants in its Hamming ball, so one shuffle colocates
neighbours. The number of rows per variant is bounded by the ball size, regardless of the corpus.
"""

from collections.abc import Sequence
from itertools import combinations, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tripdock import storage
from tripdock.frames import materialize_to_parquet
from tripdock.llm.components import component_roots
from tripdock.llm.corpus import (
    KEY_COLUMNS,
    pack_with_join_key,
    aggregate_by_key,
    unpack_columns,
)
from tripdock.llm.tasks import apply_text_udf

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42


def simhash(
    spark: SparkSession, text: Column | str, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a 64-bit fingerprint from the bits set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and A to Z are lowercased. Text with fewer than
    ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: Sequence[bytes]) -> list[int]:
        return [_fingerprint(text.lower().split(), shingle_words) for text in texts]

    return apply_text_udf(spark, compute_fingerprints, text, "bigint")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` per row. Other columns are ignored.

    Fingerprints that differ in at most ``max_distance`` bits are linked, and each connected
    component is identified by its minimum id. Blank texts are linked like any others. Rows with
    duplicate or null ids are grouped by their own text; a component containing only null ids has a
    null ``component_id``.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    return members.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per component, choosing the lowest id (nulls last).

    Ties are broken by the hash of the text, then by the hash of the other columns.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    leader_keys = members.filter(col("leader") == _dedup_sort_key()).select(
        *KEY_COLUMNS, "leader.no_id"
    )
    join_keys = leader_keys.columns
    leaders = materialize_to_parquet(
        leader_keys.groupBy(join_keys).agg((count("*") > 1).alias("is_repeated"))
    )
    corpus = pack_with_join_key(docs).withColumn("no_id", col("rest.doc_id").isNull())
    deduplicated = corpus.join(leaders.filter("NOT is_repeated"), join_keys, "semi")
    if not (tied_leaders := leaders.filter("is_repeated")).isEmpty():
        deduplicated = deduplicated.unionByName(
            _deduplicate_by_key(corpus.join(tied_leaders, join_keys, "semi"), join_keys)
        )
    return unpack_columns(deduplicated, docs.columns)


def link_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return verified (``high``, ``low``) edges between fingerprints within ``max_distance``.

    Fingerprints sharing a variant are paired only with the one nearest to that variant. Any two
    linked through the variant are both within ``max_distance`` of the nearest one, so the
    connected components are the same as with all pairs.
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n_bits in range((max_distance + 1) // 2 + 1)
        for bits in combinations(range(64), n_bits)
    ]
    mask_array = lit(np.array(flip_masks, np.uint64).view(np.int64))
    # Repartition before exploding, since the input is much smaller than the variants it produces.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    variants = (
        fingerprints.repartition(n_partitions, "fingerprint")
        .select("fingerprint", posexplode(mask_array).alias("flip", "mask"))
        .select(col("fingerprint").bitwiseXOR(col("mask")).alias("variant"), "flip")
    )
    with_nearest = variants.withColumn(
        "nearest", F.min("flip").over(Window.partitionBy("variant"))
    )
    left, right = (
        col("variant").bitwiseXOR(mask_array[col(name)]) for name in ("flip", "nearest")
    )
    candidate_pairs = with_nearest.filter(col("flip") != col("nearest")).select(
        greatest(left, right).alias("high"), least(left, right).alias("low")
    )
    distance = bit_count(col("high").bitwiseXOR(col("low")))
    return candidate_pairs.distinct().filter(distance <= max_distance)


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, id, fingerprint and ``leader`` (its component's minimum sort key)."""
    spark = docs.sparkSession
    fingerprint = simhash(spark, "text", shingle_words).alias("fingerprint")
    hashed_docs = materialize_to_parquet(
        pack_with_join_key(docs).select(*KEY_COLUMNS, "rest.doc_id", fingerprint)
    )
    with storage.scratch_folder(spark) as scratch:
        vertices = materialize_to_parquet(
            aggregate_by_key(
                hashed_docs, "fingerprint", first=F.min(_dedup_sort_key())
            ),
            scratch,
        )
        roots = component_roots(link_fingerprints(vertices, max_distance), scratch)
        with_root = vertices.join(
            roots.toDF("fingerprint", "root"), "fingerprint", "left"
        )
        with_root = materialize_to_parquet(
            with_root.withColumn("root", coalesce("root", "fingerprint")), scratch
        )
        with_leader = with_root.join(
            aggregate_by_key(with_root, "root", leader=F.min("first")), "root"
        )
        return hashed_docs.join(
            materialize_to_parquet(with_leader.select("fingerprint", "leader")),
            "fingerprint",
        )


def _deduplicate_by_key(df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Keep one row per key.

    Wrapping the key in a struct forces a separate shuffle, to which each task sends one row per key.
    """
    window_spec = Window.partitionBy(struct(*key_columns)).orderBy(
        xxhash64(col("rest").cast("string"))
    )
    return df.withColumn("n", row_number().over(window_spec)).filter("n = 1").drop("n")


def _dedup_sort_key() -> Column:
    return struct(col("doc_id").isNull().alias("no_id"), "doc_id", "key_hash")


def _fingerprint(words: list[bytes], shingle_words: int) -> int:
    shifted_words = [words[offset:] for offset in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])
