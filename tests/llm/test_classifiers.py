import math
import pickle

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    assert_unchanged_rows,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tripdock.frames import create_local_df
from tripdock.llm import queries
from tripdock.llm.corpus import read_table
from tripdock.llm.language import (
    character_gram_counts,
    identify_language,
    train_language_model,
)
from tripdock.llm.linear import sample_examples
from tripdock.llm.quality import (
    drop_low_quality,
    score_quality,
    train_quality_model,
    word_gram_shares,
)
from tripdock.llm.sparse import Ftrl
from tripdock.llm.toxicity import gram_counts, score_toxicity, train_toxicity_model


def make_labels_df(spark, rows, label_column):
    return create_local_df(spark, rows, f"doc_id bigint, {label_column} int")


def test_ftrl_follows_the_published_update_rule():
    rng = np.random.default_rng(0)
    ftrl = Ftrl(alpha=0.5, beta=1.0, l1=1.5, l2=0.2)
    examples = []
    for _ in range(100):
        features = rng.choice(8, 3, replace=False)
        examples.append(
            (features, rng.random(3, np.float32), np.float32([0 in features]))
        )
    z, n = [0.0] * 8, [0.0] * 8

    def compute_weight(i):
        denominator = (ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2
        return (
            0
            if abs(z[i]) <= ftrl.l1
            else -(z[i] - math.copysign(ftrl.l1, z[i])) / denominator
        )

    for features, values, (target,) in examples:
        probability = 1 / (
            1 + math.exp(-sum(compute_weight(i) * x for i, x in zip(features, values)))
        )
        for i, x in zip(features, values):
            gradient = (probability - target) * x
            sigma = (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / ftrl.alpha
            z[i], n[i] = z[i] + gradient - sigma * compute_weight(i), n[i] + gradient**2
    assert ftrl.fit(examples, 8, 1)[:, 0] == pytest.approx(
        list(map(compute_weight, range(8))), abs=1e-4
    )


@pytest.mark.parametrize(
    "vectorize", [word_gram_shares, gram_counts, character_gram_counts]
)
def test_features_are_independent_of_other_texts_in_batch(vectorize):
    texts = [(text or "").encode() for _, text in make_edge_case_rows()] + [
        b"Echo",
        b"Echo",
        b"\xff\xfe",
    ]
    for text, batch_features in zip(texts, vectorize(texts), strict=True):
        (single_features,) = vectorize([text])
        assert all(map(np.array_equal, batch_features, single_features))


def test_sample_is_bounded_and_deduplicated_by_id(spark):
    docs = documents(spark, make_edge_case_rows() + [(n, "text") for n in range(20)])
    edge_case_labels_df = make_labels_df(
        spark, [(906, 1), (906, 0), (900, 1), (901, None), (None, 1), (77, 1)], "label"
    )
    min_text = min(generate_text(906, 60), generate_text(907, 60))
    assert sorted(sample_examples(docs, edge_case_labels_df, 10).collect()) == [
        (900, 1, ""),
        (906, 0, min_text),
    ]
    labels_df = make_labels_df(spark, [(n, 1) for n in range(20)], "label")
    assert sample_examples(docs, labels_df, 5).count() == 5


@pytest.mark.parametrize(
    ("query", "table", "truth", "verdict", "least"),
    [
        (queries.quality_scores, "labels", "quality", "predicted", 0.97),
        (queries.toxicity_scores, "labels", "toxic", "predicted", 0.94),
        (queries.languages, "documents", "lang", "lang_pred", 0.98),
    ],
)
def test_held_out_accuracy_meets_threshold(
    spark, sample_dir, query, table, truth, verdict, least
):
    predictions_df = query(spark, sample_dir).join(
        read_table(spark, sample_dir, table), "doc_id"
    )
    is_correct = (col(truth) == col(verdict)).cast("int")
    assert predictions_df.filter("held_out").agg(avg(is_correct)).first()[0] >= least


def test_quality_model_generalizes_to_unseen_words_and_scores_edge_cases(spark):
    def generate_low_quality_text(seed):
        return generate_text(seed, 40).upper().replace(" ", "!! ")

    rows = [
        (n, generate_text(n, 40) if n % 2 else generate_low_quality_text(n))
        for n in range(40)
    ]
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(40)], "quality")
    model = train_quality_model(documents(spark, rows), labels_df)
    high_quality_rows = [
        (1, generate_text(50, 40)),
        (1, generate_text(50, 40)),
        (None, generate_text(51, 9000)),
    ]
    docs = documents(spark, [*high_quality_rows, (1, generate_low_quality_text(52))])
    assert_unchanged_rows(drop_low_quality(docs, model), high_quality_rows)

    scored_df = score_quality(documents(spark, make_edge_case_rows()), model)
    assert len(scored_df.columns) == 2 + len(CONFLICTING_COLUMNS)
    scores = [(row.text, row.score) for row in scored_df.collect()]
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[None] == dict(scores)[""]


def test_toxicity_model_is_sparse_and_flags_single_insult_in_long_text(spark):
    # "Zorgwit" and its inflections are insults made up for this test.
    rows = [
        (n, generate_text(n, 60) + (f" zorgwit{n}" if n % 4 == 0 else ""))
        for n in range(120)
    ]
    labels_df = make_labels_df(
        spark, [(n, int(n % 4 == 0)) for n in range(120)], "toxic"
    )
    model = train_toxicity_model(documents(spark, rows), labels_df)
    assert len(model.features) < 20
    docs = documents(
        spark, [*make_edge_case_rows(), (7, generate_text(500, 20_000) + " Zorgwits!")]
    )
    scored_rows = score_toxicity(docs, model).collect()
    assert len(scored_rows) == len(make_edge_case_rows()) + 1
    assert [row.doc_id for row in scored_rows if row.score >= 0.5] == [7]


def test_ambiguous_word_is_toxic_only_when_repeated(spark):
    # "Grobble" is made up for this test: harmless once, an insult when repeated.
    def make_text(seed, n_occurrences):
        return " grobble ".join(
            generate_text(10 * seed + part, 20) for part in range(n_occurrences + 1)
        )

    rows = [(n, make_text(n, (3, 1, 0, 0, 0)[n % 5])) for n in range(150)]
    labels_df = make_labels_df(
        spark, [(n, int(n % 5 == 0)) for n in range(150)], "toxic"
    )
    model = train_toxicity_model(documents(spark, rows), labels_df)
    docs = documents(
        spark,
        [
            (n_occurrences, make_text(500, n_occurrences))
            for n_occurrences in (0, 1, 3, 40)
        ],
    )
    scored_rows = score_toxicity(docs, model).collect()
    assert {row.doc_id for row in scored_rows if row.score >= 0.5} == {3, 40}


def test_identifies_languages_and_marks_text_without_letters_undetermined(spark):
    alphabets = {"el": "αβγδεζηθ", "la": "abcdefgh", "ru": "абвгдежз", None: "xyz"}
    rows = [
        (n, generate_text(n, 20, alphabets[lang]), lang)
        for n, lang in enumerate([*alphabets] * 30)
    ]
    rows += [(None, None, "la"), (1, "123", "la")]
    model = train_language_model(
        create_local_df(spark, rows, "doc_id long, text string, lang string")
    )
    assert model.languages == ["el", "la", "ru"] and model.temperature != 1
    model = pickle.loads(pickle.dumps(model))

    test_rows = [
        *make_edge_case_rows(),
        (1, "ΑΒΓ ΔΕΖ"),
        (2, "где же"),
        (3, "12 + 3 🙂"),
    ]
    predictions = {
        row.doc_id: row
        for row in identify_language(documents(spark, test_rows), model).collect()
    }
    assert [predictions[n].lang_pred for n in (1, 2, 904)] == ["el", "ru", "la"]
    assert {
        (predictions[n].lang_pred, predictions[n].score) for n in (3, 900, 901, 902)
    } == {("und", 0)}
    assert all(0 <= row.score <= 1 for row in predictions.values())


def test_learns_language_too_rare_for_uniform_sampling(spark):
    rows = [(n, generate_text(n, 8), "la") for n in range(20_000)]
    rows += [(-n, generate_text(n, 20, "αβγδεζηθ"), "el") for n in range(1, 6)]
    train_df = create_local_df(spark, rows, "doc_id long, text string, lang string")
    model = train_language_model(train_df, max_examples=100)
    test_df = documents(
        spark, [(1, generate_text(50, 20, "αβγδεζηθ")), (2, generate_text(51, 20))]
    )
    predictions_df = identify_language(test_df, model).select("doc_id", "lang_pred")
    assert dict(predictions_df.collect()) == {1: "el", 2: "la"}


def test_rejects_too_many_languages_regardless_of_sample_size(spark):
    train_df = spark.range(300).selectExpr(
        "id AS doc_id", "'text' AS text", "string(id) AS lang"
    )
    with pytest.raises(ValueError, match="at most 256 languages"):
        train_language_model(train_df, max_examples=10)


def test_models_trained_on_empty_data_return_neutral_predictions(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, [(1, "some words")])
    quality_model = train_quality_model(empty_df, make_labels_df(spark, [], "quality"))
    toxicity_model = train_toxicity_model(empty_df, make_labels_df(spark, [], "toxic"))
    language_model = train_language_model(empty_df.withColumn("lang", lit("en")))
    assert score_quality(docs, quality_model).first().score == 0.5
    assert score_toxicity(docs, toxicity_model).first().score == 0.5
    assert identify_language(docs, language_model).first().lang_pred == "und"
    assert drop_low_quality(docs, quality_model).count() == 1
    assert score_quality(empty_df, quality_model).collect() == []
    assert score_toxicity(empty_df, toxicity_model).collect() == []
    assert identify_language(empty_df, language_model).collect() == []
