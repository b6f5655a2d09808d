import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, write_table
from tripdock.frames import create_local_df
from tripdock.llm.tokenizer import ID_TYPE

ITEM = generate_text(1000, 30)
BOILERPLATE = generate_text(1001, 60)


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [(n, generate_text(n, 80)) for n in range(20)]
    rows += [
        (n, generate_text(n, 80).upper().replace(" ", "### ")) for n in range(20, 40)
    ]
    rows += [(40, generate_text(0, 80)), (41, f"{generate_text(41, 80)} {ITEM}")]
    rows += [(n, f"{BOILERPLATE} {generate_text(n, 80)}") for n in (42, 43)]
    training_labels = [(n, int(n < 20)) for n in range(5, 35)]
    write_table(data_dir, "labels", training_labels, doc_id="int64", quality="int32")
    write_table(data_dir, "benchmark", [(1, ITEM)], item_id="int64", text="string")
    return write_table(data_dir, "documents", rows, doc_id="int64", text="string")


def test_packed_tokens_reflect_all_pipeline_stages(spark, corpus_dir, tokenize):
    packed_rows = corpus_pipeline.run(spark, corpus_dir).collect()
    tokens_by_doc = {
        row.doc_id: np.frombuffer(row.token_ids, ID_TYPE).tolist()
        for row in packed_rows
    }
    assert tokens_by_doc == {
        n: [*tokenize(generate_text(n, 80)), 1] for n in (*range(20), 42, 43)
    }


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = documents(spark, make_edge_case_rows())
    result_df = stage(spark, docs, corpus_dir)
    assert name == "packing" or result_df.dtypes == docs.dtypes
    assert {904, 906, None} <= {row.doc_id for row in result_df.collect()}
    assert stage(spark, documents(spark, []), corpus_dir).collect() == []


def test_substring_deduplication_recomputes_n_chars(spark, corpus_dir):
    rows = [(1, f"{BOILERPLATE} é", 999), (2, BOILERPLATE, 999), (3, None, None)]
    docs = create_local_df(spark, rows, "doc_id bigint, text string, n_chars bigint")
    deduplicated_df = corpus_pipeline.deduplicate_substrings(spark, docs, corpus_dir)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted(deduplicated_df.collect()) == [(1, "é", 1), (3, None, None)]
