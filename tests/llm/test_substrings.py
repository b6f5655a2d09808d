import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    assert_matches_corpus_sql,
    assert_unchanged_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    write_table,
)
from tripdock.equivalents import read_equivalent_sql
from tripdock.llm.queries import unrepeated_words
from tripdock.llm.reference_block import ReferenceBlock
from tripdock.llm.substrings import drop_repeated_spans, remove_repeated_spans


def test_span_removal_matches_reference_sql_on_sample_corpus(spark, sample_dir):
    assert_matches_corpus_sql(
        unrepeated_words(spark, sample_dir),
        read_equivalent_sql(unrepeated_words),
        sample_dir,
    )


def test_span_removal_matches_reference_sql_on_edge_case_and_periodic_texts(
    spark, tmp_path
):
    shared_words = generate_text(1, 120).split()
    rows = make_edge_case_rows() + [
        (0, "\n".join(shared_words)),
        (1, "ab " * 35),
        (2, "cd " * 36),
    ]
    rows += [
        (10 + n, " \t".join([generate_text(n + 9, n), *shared_words[n : n + 33 + n]]))
        for n in range(6)
    ]
    rows += [
        (20 + n, f"{generate_text(n + 20, n)} " * (45 // n + 2))
        for n in range(1, 40, 3)
    ]
    data_dir = write_table(tmp_path, "documents", rows, doc_id="int64", text="string")
    assert_matches_corpus_sql(
        unrepeated_words(spark, data_dir),
        read_equivalent_sql(unrepeated_words),
        data_dir,
    )


@pytest.mark.parametrize("block_passages", [4, 10_000])
def test_span_removal_is_independent_of_block_size(spark, block_passages):
    rng, window = random.Random(3), 12
    texts = [rng.choices("ab", k=rng.randint(0, 60)) for _ in range(60)]
    ngrams_by_doc = [
        [tuple(t[i : i + window]) for i in range(len(t) - window + 1)] for t in texts
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    expected = []
    for doc_id, (words, ngrams) in enumerate(zip(texts, ngrams_by_doc)):
        removed_indices = {
            i + n
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(window)
        }
        expected.append(
            (
                doc_id,
                [w for i, w in enumerate(words) if i not in removed_indices],
                len(removed_indices),
            )
        )
    docs = documents(spark, list(enumerate(map(" ".join, texts))))
    actual = remove_repeated_spans(docs, window, block_passages).collect()
    assert_same_rows(
        [(row.doc_id, row.text.split(), row.n_removed) for row in actual], expected
    )


def test_finds_duplicate_span_across_two_short_factors():
    passages = pa.array([b"a b c d e f x", b"a b c y y z w", b"v c d e f u t"])
    spans = ReferenceBlock(passages, np.zeros(3, bool)).duplicate_spans(4)
    assert np.transpose(spans).tolist() == [[0, 2, 6], [2, 1, 5]]


def test_drop_repeated_spans_preserves_whitespace_and_drops_emptied_rows(spark):
    shared_text = generate_text(1, 50)
    duplicate_text = generate_text(2, 50)
    unchanged_rows = [(3, None), (4, " "), (None, f"\n{generate_text(3, 50)}\n")]
    rows = [
        (1, f"Title\n\n{shared_text}\nlast  line\n"),
        (1, f"{shared_text} end"),
        (2, duplicate_text),
        (2, duplicate_text),
    ]
    deduplicated_df = drop_repeated_spans(documents(spark, rows + unchanged_rows))
    assert_unchanged_rows(
        deduplicated_df, [(1, "Title\n\nlast  line\n"), (1, "end"), *unchanged_rows]
    )


def test_remove_repeated_spans_handles_empty_input(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
