from pyspark.sql.functions import col

from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tripdock.frames import create_local_df
from tripdock.llm.piecewise_hash import (
    fingerprint_documents,
    fingerprint_similarity,
    piecewise_hash,
)


def compute_similarities(spark, pairs, fingerprint_fn=piecewise_hash):
    pairs_df = create_local_df(spark, pairs, "one string, other string")
    fingerprints_df = pairs_df.withColumns(
        {name: fingerprint_fn(spark, name) for name in pairs_df.columns}
    )
    return [
        row[0]
        for row in fingerprints_df.select(
            fingerprint_similarity(col("one"), col("other"))
        ).collect()
    ]


def test_similarity_decreases_with_edit_size(spark):
    text = generate_text(1, 700)
    unrelated_text = generate_text(2, 700)
    variants = [
        text,
        f"new {text}",
        text[:3500] + unrelated_text[3500:],
        text[:1500] + unrelated_text[1500:],
        unrelated_text,
    ]
    scores = compute_similarities(spark, [(text, variant) for variant in variants])
    assert (
        scores[0] == 1 and 1 > scores[1] > 0.9 > scores[2] > scores[3] > scores[4] == 0
    )


def test_detects_similarity_across_block_sizes_and_in_repetitive_text(spark):
    text = generate_text(3, 900)
    repetitive_text = "Echo " * 1000
    pairs = [
        (text[:6000], text[:6300]),
        (text[:6300], text[:6000]),
        (repetitive_text, repetitive_text + text[:900]),
    ]
    assert min(compute_similarities(spark, pairs)) > 0.5


def test_signatures_are_compared_by_edit_distance_at_equal_block_sizes(spark):
    pairs = [
        ("3:ABCDEFGHIJ:abc", "3:ABCDEFGHxy:xyz"),
        ("3:ABC:abcdefgh", "6:abcdefg:x"),
        ("3:ABCDEFGH:ABCDEFGH", "12:ABCDEFGH:ABCDEFGH"),
        ("3::", "3:A:A"),
        ("3::", "3::"),
        ("3::", None),
    ]
    assert compute_similarities(spark, pairs, lambda _, name: col(name)) == [
        0.8,
        0.875,
        0,
        0,
        1,
        None,
    ]


def test_every_row_has_bounded_length_fingerprint_of_full_text(spark):
    rows = [*make_edge_case_rows(), (1, generate_text(904, 30_000) + "!")]
    result_rows = fingerprint_documents(documents(spark, rows)).collect()
    assert len(result_rows) == len(rows) and all(
        len(row.fingerprint) < 400 for row in result_rows
    )
    distinct_pairs = {(row.text or "", row.fingerprint) for row in result_rows}
    assert (
        len(distinct_pairs)
        == len(dict(distinct_pairs))
        == len({row.fingerprint for row in result_rows})
    )
    assert dict(distinct_pairs)[""] == "3::"
    assert fingerprint_documents(documents(spark, [])).collect() == []
