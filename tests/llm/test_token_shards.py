import zlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tripdock.errors import LoadError
from tripdock.llm.corpus import read_table
from tripdock.llm.queries import sharded_tokens
from tripdock.llm.token_shards import write_token_shards
from tripdock.llm.tokenizer import ID_TYPE, TextEncoder, default_tokenizer_file
from tripdock.llm.wavelet import WaveletMatrix

EDGE_CASE_TEXT = st.text("ab sTt'l.,!19\n\t\r\x1c\x85\xa0 　éà日🙂", max_size=40)


@pytest.fixture(scope="module")
def encode(spark) -> TextEncoder:
    return TextEncoder(spark, default_tokenizer_file(), end_id=7)


@settings(max_examples=300, deadline=None)
@given(st.lists(EDGE_CASE_TEXT | st.text(), max_size=5))
def test_per_word_encoding_matches_full_text_encoding(encode, tokenize, texts):
    encoded = encode([text.encode() for text in texts])
    assert encoded == [
        np.array([*tokenize(text), 7], ID_TYPE).tobytes() for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark):
    path = str(Path(default_tokenizer_file()).with_name("word_bpe_49k.json"))
    text = "It's  A-OK."
    (token_ids,) = TextEncoder(spark, path, end_id=0)([text.encode()])
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(token_ids, ID_TYPE).tolist() == [*expected, 0]


@pytest.mark.parametrize(
    ("length", "n_kinds"), [(0, 1), (1, 1), (512, 2), (5000, 256), (200_001, 70_000)]
)
def test_wavelet_matrix_queries_match_numpy(length, n_kinds):
    tokens = (
        np.random.default_rng(length).integers(0, n_kinds, length).astype(np.uint32) * 3
    )
    matrix = WaveletMatrix.of(tokens)
    assert np.array_equal(matrix.tokens(), tokens)
    assert np.array_equal(matrix.access(np.arange(0, length, 97)), tokens[::97])
    for token in {0, 1, 3, 10**6, *tokens[-2:].tolist()}:
        assert matrix.count(token) == np.count_nonzero(tokens == token)
        assert np.array_equal(
            matrix.occurrences(token), np.flatnonzero(tokens == token)
        )


def test_shards_round_trip_documents_and_support_token_lookups(
    spark, tmp_path, tokenize
):
    rows = make_edge_case_rows() + [(n, generate_text(n, 200)) for n in range(30)]
    output_dir = str(tmp_path / "the [shards]")
    shards = write_token_shards(
        documents(spark, rows), output_dir, default_tokenizer_file(), 0, 4000
    )
    assert shards.manifest.count() == len(list(Path(output_dir).glob("*.wm"))) > 5

    stored_rows = sorted(shards.documents().collect(), key=lambda row: row.start)
    token_ids = [np.frombuffer(row.token_ids, ID_TYPE).tolist() for row in stored_rows]
    doc_ids = [row.doc_id for row in stored_rows]
    assert_same_rows(
        zip(doc_ids, token_ids),
        [(doc_id, [*tokenize(text), 0]) for doc_id, text in rows],
    )
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    end_offsets = np.cumsum([row.n_tokens for row in stored_rows]).tolist()
    assert [row.start for row in stored_rows] == [0, *end_offsets[:-1]]

    all_tokens = np.concatenate(token_ids)
    lookup_rows = shards.tokens_at(
        [0, 5000, len(all_tokens) - 1, len(all_tokens)]
    ).collect()
    assert dict(lookup_rows) == {
        position: all_tokens[position] for position in (0, 5000, len(all_tokens) - 1)
    }
    counts = shards.counts([0, 275, 50256]).collect()
    assert dict(counts) == {
        token: np.count_nonzero(all_tokens == token) for token in (0, 275, 50256)
    }
    expected_end_tokens = [
        (end - 1, row.doc_id, row.n_tokens - 1)
        for row, end in zip(stored_rows, end_offsets)
    ]
    assert_same_rows(shards.occurrences(0).collect(), expected_end_tokens)


def test_write_token_shards_accepts_empty_input_and_rejects_non_empty_directory(
    spark, tmp_path
):
    args = documents(spark, []), str(tmp_path), default_tokenizer_file()
    assert write_token_shards(*args).documents().count() == 0
    with pytest.raises(LoadError, match="not empty"):
        write_token_shards(*args)


def test_sample_corpus_checksums_match_direct_encoding(spark, sample_dir, tokenize):
    expected, start = [], 0
    for row in read_table(spark, sample_dir, "documents").orderBy("doc_id").collect():
        token_ids = np.array([*tokenize(row.text), 0], ID_TYPE)
        expected.append((row.doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert_same_rows(sharded_tokens(spark, sample_dir).collect(), expected)
