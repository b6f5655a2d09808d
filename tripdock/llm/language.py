"""Language identification: multinomial logistic regression on TF-IDF character n-grams."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    lit,
    map_from_arrays,
    when,
    xxhash64,
)

from tripdock import storage
from tripdock.frames import materialize_to_parquet
from tripdock.llm.linear import (
    MAX_WEIGHTS,
    LinearModel,
    document_frequencies,
    fit,
    sample_examples,
)
from tripdock.llm.sparse import Ftrl, SparseRows, margins_to_probabilities

UNDETERMINED = "und"
MAX_LANGUAGE_EXAMPLES = 20_000
LANGUAGE_FTRL = Ftrl(alpha=1.0, beta=0.1, l1=0.05, l2=0.05)

_FEATURE_BITS = 17
_N_FEATURES = 1 << _FEATURE_BITS
_MAX_LANGUAGES = MAX_WEIGHTS // _N_FEATURES
_MAX_NGRAM_SIZE = 3
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_RESERVED_SHARE = 0.1
_CALIBRATION_FOLDS = 8
_TEMPERATURES = np.geomspace(0.1, 10, 201)


@dataclass(frozen=True)
class LanguageModel:
    """A linear model with one output per language. Its logits are divided by ``temperature``."""

    languages: list[str]
    linear: LinearModel
    temperature: float


def train_language_model(
    docs: DataFrame,
    label_col: str = "lang",
    max_examples: int = MAX_LANGUAGE_EXAMPLES,
    ftrl: Ftrl = LANGUAGE_FTRL,
) -> LanguageModel:
    """Train a language classifier on the documents with a non-null ``label_col``.

    Document frequencies are computed over all labelled documents. Weights are fitted on a sample
    of at most ``max_examples`` (see ``sample_examples``), excluding texts without letters and a
    one-eighth holdout used for temperature scaling. 10% of the sample is allocated equally across
    languages, so rare ones are represented despite class imbalance. Raises ``ValueError`` if there
    are more than 256 languages.
    """
    spark = docs.sparkSession
    label = col(label_col).cast("string").alias("label")
    labelled = docs.select("doc_id", col("text").cast("string"), label).dropna(
        subset="label"
    )
    label_counts = dict(labelled.groupBy("label").count().take(_MAX_LANGUAGES + 1))
    if len(label_counts) > _MAX_LANGUAGES:
        raise ValueError(f"A model can tell at most {_MAX_LANGUAGES} languages apart")
    frequencies = document_frequencies(labelled, character_gram_counts, _N_FEATURES)
    idf = 1 + np.log((1 + sum(label_counts.values())) / (1 + frequencies))
    vectorize = partial(_tf_idf, idf)

    with storage.scratch_folder(spark) as scratch_dir:
        sample = sample_examples(
            labelled,
            labelled,
            max_examples,
            _stratified_sample_order(label_counts, max_examples),
        )
        sample = materialize_to_parquet(sample.filter(_has_letter()), scratch_dir)
        first_ids = dict(sample.groupBy("label").agg(F.min("doc_id")).collect())
        languages = sorted(first_ids) or [UNDETERMINED]
        label_index = array_position(lit(languages), col("label")) - 1
        examples = sample.withColumn("label", label_index)
        is_first = col("doc_id").isin(list(first_ids.values()))
        is_holdout = (xxhash64("doc_id") % _CALIBRATION_FOLDS == 0) & ~is_first
        n_outputs = max(2, len(languages))
        model = fit(
            examples.filter(~is_holdout), vectorize, _N_FEATURES, n_outputs, ftrl
        )
        return LanguageModel(
            languages, model, _fit_temperature(examples.filter(is_holdout), model)
        )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability ``score``, in one pass without a shuffle.

    Each row is classified independently on its full text, and ties go to the language that sorts
    first. Null text and text without letters get ``und`` with score 0, as does all text if the
    model had no training examples.
    """
    languages = model.languages
    temperature = model.temperature

    def predict_top_language(logits: np.ndarray) -> list[tuple[str, float]]:
        probabilities = margins_to_probabilities(logits / temperature)[
            :, : len(languages)
        ]
        return [(languages[row.argmax()], row.max()) for row in probabilities]

    prediction = model.linear.column(
        docs.sparkSession, predict_top_language, "struct<lang: string, score: double>"
    )
    is_classifiable = _has_letter() & lit(languages != [UNDETERMINED])
    return docs.withColumns(
        {
            "lang_pred": when(is_classifiable, prediction["lang"]).otherwise(
                UNDETERMINED
            ),
            "score": when(is_classifiable, prediction["score"]).otherwise(0.0),
        }
    )


def character_gram_counts(texts: Sequence[bytes]) -> SparseRows:
    """Count hashed character n-grams of length 1 to 3 in each lowercased text."""
    padded = [f" {text.decode(errors='replace').lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    text_indices = np.repeat(np.arange(len(texts)), [len(text) for text in padded])
    ngrams = []
    hashes = np.ones(len(code_points) + 1, np.uint64)
    for offset in range(_MAX_NGRAM_SIZE):
        hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
        same_text = text_indices[: len(hashes)] == text_indices[offset:]
        ngrams.append(
            (
                text_indices[offset:][same_text],
                hashes[same_text] >> (64 - _FEATURE_BITS),
            )
        )
    return SparseRows.counting(ngrams, len(texts))


def _stratified_sample_order(
    label_counts: Mapping[str, int], max_examples: int
) -> Column:
    """Build a sort key that orders by id hash, with each language's reserved quota first.

    Rank within a language is estimated from the hash and label count, avoiding a per-language sort.
    """
    labels = lit(list(label_counts))
    counts = lit(list(label_counts.values()))
    count_map = map_from_arrays(
        labels.cast("array<string>"), counts.cast("array<bigint>")
    )
    quantile = xxhash64("doc_id") / 2.0**64 + 0.5
    rank = quantile * count_map[col("label")]
    quota = _RESERVED_SHARE * max_examples / max(1, len(label_counts))
    return when(rank < quota, rank - quota).otherwise(quantile)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _tf_idf(rarity: np.ndarray, texts: Sequence[bytes]) -> SparseRows:
    counts = character_gram_counts(texts)
    weights = (1 + np.log(counts.values)) * rarity[counts.features]
    return counts.with_values(weights).normalized()


def _fit_temperature(examples: DataFrame, model: LinearModel) -> float:
    """Return the temperature that minimizes log loss on held-out examples, or 1 if there are none.

    Labels are smoothed by one pseudo-count, as in Platt scaling, so a holdout set with no
    misclassifications does not make the model overconfident.
    """
    logits = model.column(examples.sparkSession, list, "array<double>")
    rows = examples.select("label", logits).collect()
    if not rows:
        return 1.0
    labels, margins = map(np.array, zip(*rows, strict=True))
    smoothing = 1 / (len(rows) + 1)
    targets = (
        np.eye(margins.shape[1])[labels] * (1 - smoothing)
        + smoothing / margins.shape[1]
    )

    def log_loss(temperature: float) -> float:
        scaled = margins / temperature
        return (
            np.logaddexp.reduce(scaled, axis=1) - (targets * scaled).sum(axis=1)
        ).sum()

    return float(min(_TEMPERATURES, key=log_loss))
