import random
import string
import tracemalloc
import zlib

import numpy as np
import pytest

from gridwright.llm import queries, toxicity
from gridwright.plans.shaping import create_local_table
from tests.helpers import plan_of, collect_sorted_tuples
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    table_rows,
    with_conflicting_columns,
    words,
)

# Synthetic words that stand in for real insults.
INSULTS = ["snollygork", "blatherzump", "fünkelpütz"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def generate_examples(seed, count):
    rng = random.Random(seed)
    for n in range(count):
        tokens = words(rng, rng.randrange(5, 200), 300)
        if n % 4 == 0:
            tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
        yield " ".join(tokens)


def gibberish(rng, n_words):
    """Generate a text of random words that share few n-grams."""
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=10)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def training(spark):
    labels = [
        *((n, int(n % 4 == 0)) for n in range(300)),
        (0, 1),
        (None, 1),
        (300, 1),
        (301, None),
        (999, 1),
    ]
    docs = make_documents(spark, [*generate_examples(0, 300), None, "unlabelled"])
    return with_conflicting_columns(docs), with_conflicting_columns(
        create_local_table(spark, labels, LABEL_SCHEMA)
    )


@pytest.fixture(scope="module")
def model(training):
    return toxicity.train(*training)


def predict_toxicity(spark, texts, model):
    return [
        predicted
        for _, _, predicted in collect_sorted_tuples(
            toxicity.score_documents(make_documents(spark, texts), model)
        )
    ]


def test_classifies_unseen_texts(spark, model):
    assert predict_toxicity(spark, generate_examples(1, 200), model) == [
        int(n % 4 == 0) for n in range(200)
    ]


def test_detects_insult_at_any_position_in_long_text(spark, model):
    filler = " ".join(words(random.Random(2), 50_000, 300))
    texts = [
        f"{filler[:pos]} {INSULTS[2].upper()} {filler[pos:]}"
        for pos in (0, toxicity.PASSAGE_CHARS - 5, len(filler))
    ]
    assert predict_toxicity(spark, [filler, *texts], model) == [0, 1, 1, 1]


def test_near_duplicate_training_texts_do_not_mask_other_insults(spark):
    original = " ".join([INSULTS[0], *words(random.Random(4), 200, 100_000)])
    texts = [*generate_examples(0, 300), *(f"{original} copy{n}" for n in range(150))]
    labels = create_local_table(
        spark, ((n, int(n % 4 == 0 or n >= 300)) for n in range(450)), LABEL_SCHEMA
    )
    model = toxicity.train(make_documents(spark, texts), labels)
    assert predict_toxicity(spark, generate_examples(1, 200), model) == [
        int(n % 4 == 0) for n in range(200)
    ]


def test_model_is_independent_of_partitioning(training, model):
    retrained = toxicity.train(*(df.repartition(3) for df in training))
    assert all(np.array_equal(a, b) for a, b in zip(model, retrained))


def test_ngram_pruning_does_not_change_model(spark, monkeypatch):
    rng = random.Random(5)
    docs = make_documents(
        spark, [f"{text} {gibberish(rng, 20)}" for text in generate_examples(0, 60)]
    )
    labels = create_local_table(
        spark, ((n, int(n % 4 == 0)) for n in range(60)), LABEL_SCHEMA
    )
    model = toxicity.train(docs, labels)
    original_filter = toxicity._can_earn_trust
    keep_mask = []

    def keep_all_ngrams(ratios, *sums):
        keep_mask.extend(original_filter(ratios, *sums))
        return np.ones(len(ratios), bool)

    monkeypatch.setattr(toxicity, "_can_earn_trust", keep_all_ngrams)
    assert all(
        np.array_equal(a, b) for a, b in zip(model, toxicity.train(docs, labels))
    )
    assert len(model.features) and not all(keep_mask)


def test_training_memory_is_bounded_with_millions_of_ngrams(spark):
    rng = random.Random(6)
    docs = make_documents(
        spark, [f"{gibberish(rng, 500)} {INSULTS[0] * (n % 2)}" for n in range(200)]
    )
    labels = create_local_table(spark, ((n, n % 2) for n in range(200)), LABEL_SCHEMA)
    tracemalloc.start()
    try:
        model = toxicity.train(docs, labels)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 150e6
    assert predict_toxicity(
        spark, [gibberish(rng, 500), f"{gibberish(rng, 500)} {INSULTS[0]}"], model
    ) == [0, 1]


def test_training_sample_respects_max_docs_with_duplicate_ids(spark, monkeypatch):
    docs = create_local_table(
        spark,
        ((n % 4, text) for n, text in enumerate(generate_examples(3, 200))),
        "doc_id bigint, text string",
    )
    fit, sample_sizes = toxicity._fit, []
    monkeypatch.setattr(
        toxicity,
        "_fit",
        lambda sample, *args: sample_sizes.append(len(sample)) or fit(sample, *args),
    )
    toxicity.train(
        docs, create_local_table(spark, [(0, 1), (1, 0)], LABEL_SCHEMA), max_docs=40
    )
    assert sample_sizes == [40]


def test_edge_case_documents_are_scored_and_retained(spark, model):
    docs = make_edge_case_documents(spark)
    scored = toxicity.score_documents(docs, model).collect()
    assert [row.doc_id for row in scored] == [row.doc_id for row in docs.collect()]
    assert (
        all(0 <= row.score < 0.5 for row in scored)
        and scored[0].score == scored[1].score
    )
    filtered_df = toxicity.drop_toxic(docs, model)
    assert filtered_df.collect() == docs.collect() and "Exchange" not in plan_of(
        filtered_df
    )


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0), ([(0, 0)], 0), ([(0, 1)], 1)]
)
def test_insufficient_training_data_gives_constant_prediction(spark, labels, expected):
    model = toxicity.train(
        make_documents(spark, ["some text"]),
        create_local_table(spark, labels, LABEL_SCHEMA),
    )
    assert predict_toxicity(spark, ["anything", None], model) == [expected] * 2


def test_query_accuracy_on_held_out_documents(spark, data_root):
    scores = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, str(data_root / "sf0.1")).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores.items()
    )
    labels = [
        label
        for label in table_rows(data_root / "sf0.1", "labels")
        if scores[label["doc_id"]].held_out
    ]

    def positive_rate(toxic, qualities=(0, 1)):
        doc_ids = [
            label["doc_id"]
            for label in labels
            if label["toxic"] == toxic and label["quality"] in qualities
        ]
        return np.mean([scores[doc_id].predicted for doc_id in doc_ids])

    # Label noise: about 6% of the documents labelled toxic are low-quality texts that contain no insult.
    assert (
        positive_rate(0) < 0.01
        and positive_rate(1, qualities=[1]) > 0.95
        and positive_rate(1) > 0.9
    )
