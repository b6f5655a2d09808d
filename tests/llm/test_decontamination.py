import random

from tests.llm.corpora import (
    assert_matches_corpus_sql,
    assert_unchanged_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    write_table,
)
from tripdock.equivalents import read_equivalent_sql
from tripdock.frames import create_local_df
from tripdock.llm.decontamination import drop_contaminated, mark_contamination
from tripdock.llm.queries import contamination

BENCHMARK_TEXT = generate_text(1, 40)


def make_benchmark_df(spark, rows):
    return create_local_df(spark, rows, "item_id bigint, text string")


def test_contamination_matches_brute_force_on_sample_corpus(spark, sample_dir):
    assert_matches_corpus_sql(
        contamination(spark, sample_dir), read_equivalent_sql(contamination), sample_dir
    )


def test_contamination_matches_brute_force_on_short_items_ties_and_edge_cases(
    spark, tmp_path
):
    rng = random.Random(2)
    words = BENCHMARK_TEXT.split()

    def generate_repetitive_text(n_words):
        return "".join(rng.choice(["a ", "B, ", "b\n"]) for _ in range(n_words))

    items = [(n, generate_repetitive_text(n)) for n in (7, 9, 12, 13, 14, 30, 100)]
    items += [
        (2, BENCHMARK_TEXT),
        (10, BENCHMARK_TEXT),
        (10, BENCHMARK_TEXT),
        (3, None),
        (4, "?!"),
        (5, "LEAST"),
        (6, "école"),
    ]
    items += [(None, generate_text(908, 20)), (8, "echo " * 20), (11, "x" * 50_000)]
    rows = make_edge_case_rows() + [(n, generate_repetitive_text(n)) for n in range(80)]
    rows += [(100 + n, "-".join(words[n : n + 12 + n % 3]).upper()) for n in range(27)]
    write_table(tmp_path, "benchmark", items, item_id="int64", text="string")
    corpus_dir = write_table(tmp_path, "documents", rows, doc_id="int64", text="string")
    assert_matches_corpus_sql(
        contamination(spark, corpus_dir), read_equivalent_sql(contamination), corpus_dir
    )


def test_contamination_matches_brute_force_on_templated_items(spark, tmp_path):
    phrase = generate_text(20, 12)
    items = [
        (n, f"{generate_text(100 + n, 3)} {phrase} {generate_text(200 + n, 3)}")
        for n in range(60)
    ]
    rows = [
        (n, f"{generate_text(300 + n, 9)} {phrase} {generate_text(400 + n, 9)}")
        for n in range(40)
    ]
    rows += [
        (50, f"{phrase} {generate_text(207, 3)}"),
        (51, f"{generate_text(108, 3)} {phrase} {generate_text(209, 3)}"),
    ]
    write_table(tmp_path, "benchmark", items, item_id="int64", text="string")
    corpus_dir = write_table(tmp_path, "documents", rows, doc_id="int64", text="string")
    marked_df = contamination(spark, corpus_dir)
    assert_matches_corpus_sql(marked_df, read_equivalent_sql(contamination), corpus_dir)
    assert {50, 51} <= {
        row.doc_id for row in marked_df.filter("contaminated").collect()
    }


def test_treating_all_fingerprints_as_hot_keys_preserves_results(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("ab", k=n_words)) for n_words in range(70)]
    benchmark_df = make_benchmark_df(
        spark, [*enumerate(texts[5:40:3]), (90, BENCHMARK_TEXT), (91, "echo " * 20)]
    )
    docs = documents(
        spark, [*make_edge_case_rows(), *enumerate(texts), (99, BENCHMARK_TEXT.upper())]
    )
    all_hot_keys_df, no_hot_keys_df = (
        mark_contamination(docs, benchmark_df, max_partners=threshold).select(
            "text", "hit_spans", "item_ids"
        )
        for threshold in (0, 10**6)
    )
    assert sorted(map(repr, all_hot_keys_df.collect())) == sorted(
        map(repr, no_hot_keys_df.collect())
    )


def test_drops_documents_with_at_least_five_percent_word_overlap(spark):
    excerpt = " ".join(BENCHMARK_TEXT.split()[:13])
    clean_rows = [(1, f"{excerpt} {generate_text(3, 248)}"), *make_edge_case_rows()]
    docs = documents(
        spark,
        [
            (1, f"{excerpt} {generate_text(3, 247)}"),
            (None, BENCHMARK_TEXT),
            *clean_rows,
        ],
    )
    assert_unchanged_rows(
        drop_contaminated(docs, make_benchmark_df(spark, [(1, BENCHMARK_TEXT)])),
        clean_rows,
    )


def test_reports_hits_as_merged_word_spans(spark):
    docs = documents(
        spark,
        [(1, f"one two {BENCHMARK_TEXT} {BENCHMARK_TEXT} three {BENCHMARK_TEXT}")],
    )
    marked_row = mark_contamination(
        docs, make_benchmark_df(spark, [(9, BENCHMARK_TEXT), (10, BENCHMARK_TEXT)])
    ).first()
    assert marked_row.hit_spans == [(2, 82), (83, 123)]
    assert (marked_row.n_words, marked_row.item_ids, marked_row.spans) == (
        123,
        ["10", "9"],
        "spans",
    )


def test_empty_corpus_or_benchmark_yields_no_contamination(spark):
    assert (
        mark_contamination(
            documents(spark, []), make_benchmark_df(spark, [(1, BENCHMARK_TEXT)])
        ).count()
        == 0
    )
    clean_df = drop_contaminated(
        documents(spark, [(1, BENCHMARK_TEXT)]), make_benchmark_df(spark, [])
    )
    assert_unchanged_rows(clean_df, [(1, BENCHMARK_TEXT)])
