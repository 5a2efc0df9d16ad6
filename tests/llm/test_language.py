import random
import zlib
from collections import Counter

import numpy as np
import pytest

from gridwright.llm import language, queries
from gridwright.llm.training import balanced_sample
from gridwright.plans.shaping import create_local_table
from tests.helpers import plan_of, collect_sorted_tuples
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    table_rows,
    with_conflicting_columns,
)

# Three synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES = {
    "aa": ["kal", "mir", "tos"],
    "bb": ["lak", "rim", "sot"],
    "cc": ["жи", "ны", "ко"],
}
DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"


def random_text(rng, lang, n_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, random_text(rng, lang, rng.randint(3, 60)), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 30)
    ]
    rows += [
        rows[0],
        (100, None, "dd"),
        (101, "", "dd"),
        (102, "no language", None),
        (None, "no id", "dd"),
    ]
    return language.train(
        with_conflicting_columns(create_local_table(spark, rows, DOCUMENT_SCHEMA)),
        steps=100,
    )


def predict_languages(spark, texts, model):
    return [
        lang
        for _, lang, _ in collect_sorted_tuples(
            language.identify_languages(make_documents(spark, texts), model)
        )
    ]


def reference_logits(model, window):
    pooled = [
        np.max(
            [
                sum(tap[window[start + offset]] for offset, tap in enumerate(kernel))
                for start in range(65 - len(kernel))
            ],
            axis=0,
        )
        for kernel in model.filters
    ]
    return np.maximum(np.concatenate(pooled), 0) @ model.weights + model.biases


def random_model(rng):
    filters = [rng.normal(size=(width, 256, 2)) for width in language.FILTER_WIDTHS]
    return language.LanguageModel(
        ["a", "b", "c"], filters, rng.normal(size=(6, 3)) / 5, rng.normal(size=3)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = random_model(rng)
    windows = rng.integers(5, size=(64, 3))
    labels = np.array([0, 2, 1])

    def compute_loss():
        logits = np.array([reference_logits(model, window) for window in windows.T])
        return np.mean(np.log(np.exp(logits).sum(axis=1)) - logits[range(3), labels])

    baseline_loss = compute_loss()
    for params, gradient in zip(
        [*model.filters, *model[2:]],
        language.compute_gradients(model, windows, labels),
        strict=True,
    ):
        perturbation = 1e-7 * rng.normal(size=params.shape)
        params += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        params -= perturbation


def test_batched_inference_matches_reference_convolution(spark):
    model = random_model(np.random.default_rng(1))
    text_bytes = random_text(random.Random(1), "cc", 20).encode()
    windows = [
        text_bytes[start : start + 64] for start in range(0, len(text_bytes), 64)
    ]
    exp_logits = np.exp(
        sum(
            len(window) * reference_logits(model, window.ljust(64))
            for window in windows
        )
        / len(text_bytes)
    )
    [(_, lang, score)] = collect_sorted_tuples(
        language.identify_languages(make_documents(spark, [text_bytes.decode()]), model)
    )
    assert (lang, score) == (
        model.languages[exp_logits.argmax()],
        pytest.approx(exp_logits.max() / exp_logits.sum(), rel=1e-5),
    )


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(2)
    expected = [*SYLLABLES] * 40
    assert model.languages == [*SYLLABLES]
    assert (
        predict_languages(
            spark,
            [random_text(rng, lang, rng.randint(3, 99)) for lang in expected],
            model,
        )
        == expected
    )


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(3)
    assert predict_languages(
        spark,
        [f"{random_text(rng, 'aa', 25_000)} {random_text(rng, 'bb', 75_000)}"],
        model,
    ) == ["bb"]


def test_edge_case_rows(spark, model):
    docs = make_edge_case_documents(spark)
    predictions = language.identify_languages(docs, model).collect()
    assert [tuple(row) for row in predictions[:5]] == [
        (doc_id, "und", 0.0) for doc_id in range(5)
    ]
    assert len(predictions) == docs.count() and all(
        row.lang_pred in SYLLABLES and 0 < row.score <= 1 for row in predictions[5:]
    )
    filtered_df = language.filter_by_language(docs, model, min_score=0)
    assert filtered_df.collect() == docs.collect()[5:]
    assert plan_of(filtered_df).count("identify(") == 1


def test_empty_training_set(spark):
    model = language.train(create_local_table(spark, [], DOCUMENT_SCHEMA))
    assert predict_languages(spark, ["words", None], model) == ["und", "und"]
    assert collect_sorted_tuples(
        language.filter_by_language(make_documents(spark, ["words", None]), model)
    ) == [(0, "words")]


def test_samples_are_bounded_balanced_and_deterministic(spark):
    df = spark.range(5000).selectExpr(
        "id doc_id", "CASE WHEN id < 20 THEN 'rare' ELSE 'common' END label"
    )
    sample = collect_sorted_tuples(balanced_sample(df, 200), "doc_id", "label")
    label_counts = Counter(label for _, label in sample)
    assert label_counts["rare"] == 20 and 70 < label_counts["common"] < 130
    assert sample == collect_sorted_tuples(
        balanced_sample(df.repartition(3), 200), "doc_id", "label"
    )


def test_document_languages_query_held_out_accuracy(spark, corpus_dir):
    predictions = {
        row.doc_id: row
        for row in queries.document_languages(spark, corpus_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in predictions.items()
    )
    held_out_docs = [
        doc
        for doc in table_rows(corpus_dir, "documents")
        if predictions[doc["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [
                predictions[doc["doc_id"]].lang_pred == doc["lang"]
                for doc in held_out_docs
            ]
        )
        > 0.98
    )
