import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, write_table
from tripdock.frames import create_local_df
from tripdock.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_pieces,
    plan_patterns,
)
from tripdock.llm.queries import packed_pieces
from tripdock.llm.tokenizer import ID_TYPE, default_tokenizer_file


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 12)))
def test_histogram_plan_matches_worst_fit_decreasing(histogram):
    bin_loads = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if not bin_loads or min(bin_loads) + length > 20:
            bin_loads.append(0)
        bin_loads[bin_loads.index(min(bin_loads))] += length
    planned_loads, packed_counts = [], Counter()
    for pattern, count in plan_patterns(histogram, 20).items():
        planned_loads += [
            sum(length * n_chunks for length, n_chunks in pattern)
        ] * count
        packed_counts.update({length: n_chunks * count for length, n_chunks in pattern})
    assert sorted(planned_loads) == sorted(bin_loads)
    assert packed_counts == histogram


def test_plans_single_pattern_for_a_trillion_equal_length_chunks():
    assert plan_patterns({100: 10**12}, 2048) == {((100, 20),): 10**12 // 20}


def test_packs_every_token_exactly_once_without_gaps(spark, tmp_path, tokenize):
    rows = make_edge_case_rows() + [(n, generate_text(n, 3 * n)) for n in range(200)]
    rows += [(1000 + n, generate_text(1, 30)) for n in range(300)]
    corpus_dir = write_table(tmp_path, "documents", rows, doc_id="int64", text="string")
    chunks = packed_pieces(spark, corpus_dir).orderBy("offset").collect()

    expected = []
    for doc_id, text in rows:
        token_ids = np.array([*tokenize(text), 1], ID_TYPE)
        for start in range(0, len(token_ids), 2048):
            chunk = token_ids[start : start + 2048]
            expected.append(
                (doc_id, start, len(chunk), zlib.crc32(chunk), len(token_ids))
            )
    assert_same_rows([chunk[:5] for chunk in chunks], expected)

    sequence_lengths = defaultdict(int)
    for chunk in chunks:
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert max(sequence_lengths.values()) == 2048
    assert sum(sequence_lengths.values()) > 0.97 * 2048 * len(sequence_lengths)


def test_pads_sequences_unless_length_is_a_power_of_two(spark):
    rows = [(n, n, np.full(n, n, ID_TYPE).tobytes()) for n in (7, 6, 4)]
    chunks_df = create_local_df(
        spark, rows, "doc_id bigint, length bigint, token_ids binary"
    )
    packed_df = pack_pieces(
        chunks_df.withColumns({"Offset": lit("old"), "rank": lit("mine")}), 8
    )
    assert packed_df.columns == [
        "doc_id",
        "length",
        "token_ids",
        "rank",
        "sequence_id",
        "offset",
    ]
    sequences = assemble_sequences(packed_df, 8, pad_id=9).collect()
    assert sorted(
        np.frombuffer(row.token_ids, ID_TYPE).tolist() for row in sequences
    ) == [
        [4] * 4,
        [6] * 6 + [9, 9],
        [7] * 7 + [9],
    ]


def test_empty_input_yields_no_chunks(spark):
    chunks_df = chunk_documents(documents(spark, []), default_tokenizer_file())
    assert pack_pieces(chunks_df).count() == 0


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(create_local_df(spark, [(length,)], "length int"), 8)
