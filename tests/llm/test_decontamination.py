import random
from itertools import combinations

import pytest
import regex

from gridwright.llm import decontamination, queries
from gridwright.llm.decontamination import (
    OverlapConfig,
    detect_contamination,
    drop_contaminated,
    find_leaked_spans,
)
from gridwright.plans.shaping import create_local_table
from tests.helpers import plan_of, collect_sorted_tuples
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    table_rows,
    with_conflicting_columns,
    words,
)


def make_benchmark(spark, texts):
    return create_local_table(spark, enumerate(texts), "item_id bigint, text string")


def split(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def brute_force(texts, items, config):
    benchmark_ngrams = [
        (item_id, item[start : start + config.window])
        for item_id, item in enumerate(map(split, items))
        for start in range(
            max(len(item) - config.window + 1, len(item) >= config.min_words)
        )
    ]
    for doc_id, doc_words in enumerate(map(split, texts)):
        spans = []
        for start in range(len(doc_words)):
            for item_id, ngram in benchmark_ngrams:
                stop, max_substitutions = start + len(ngram), config.substitutions * (
                    len(ngram) == config.window
                )
                if (
                    stop <= len(doc_words)
                    and sum(a != b for a, b in zip(ngram, doc_words[start:stop]))
                    <= max_substitutions
                ):
                    span_start, span_stop, min_item_id = (
                        spans.pop()
                        if spans and start <= spans[-1][1]
                        else (start, stop, item_id)
                    )
                    spans.append(
                        (span_start, max(span_stop, stop), min(min_item_id, item_id))
                    )
        yield from (
            (doc_id, span_start, span_stop - span_start, item_id)
            for span_start, span_stop, item_id in spans
        )


def test_matches_any_two_substitutions_but_not_three(spark):
    item = [f"word{n}" for n in range(13)]
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("other" if n in positions else word for n, word in enumerate(item))
        for positions in substitutions
    ]
    spans = find_leaked_spans(
        make_documents(spark, texts), make_benchmark(spark, [", ".join(item).upper()])
    )
    assert collect_sorted_tuples(spans) == [
        (doc_id, 0, 13, 0)
        for doc_id, positions in enumerate(substitutions)
        if len(positions) == 2
    ]


@pytest.mark.parametrize(
    "overlap",
    [OverlapConfig(), OverlapConfig(11, 2, 5, ("###-#",))],
    ids=["two masks", "one mask"],
)
def test_spans_match_brute_force(spark, any_size, overlap):
    rng = random.Random(0)
    items = [words(rng, length, 12) for length in (3, 7, 8, 12, 13, 14, 30, 45)]
    items += [items[-1][10:40], ["w0"] * 20]

    def make_noisy_excerpt():
        item = rng.choice(items)
        return [
            word if rng.random() < 0.9 else "new"
            for word in item[rng.choice([0, 0, 1, 9]) :]
        ]

    texts = [
        " ".join(
            words(rng, n % 3, 12)
            + make_noisy_excerpt()
            + words(rng, n % 5, 12)
            + make_noisy_excerpt()
        )
        for n in range(70)
    ]
    items = [" ".join(item) for item in items]
    expected = list(brute_force(texts, items, overlap))
    assert 30 < len(expected)
    assert (
        collect_sorted_tuples(
            find_leaked_spans(
                make_documents(spark, texts), make_benchmark(spark, items), overlap
            )
        )
        == expected
    )


def test_shared_template_does_not_cause_join_explosion(spark, any_size, monkeypatch):
    rng, captured_candidates = random.Random(2), []
    template = words(rng, 9)
    items = [
        words(rng, n % 3, 30) + template + words(rng, 1 + n % 5, 30) for n in range(240)
    ] + [words(rng, 14)]
    texts = [
        [word if rng.random() < 0.9 else "new" for word in item] for item in items[::8]
    ]
    texts += [
        template,
        ["new"] * 3 + template + ["new"] * 3,
        words(rng, 4, 30) + template + words(rng, 4, 30),
    ]
    texts, items = ([" ".join(row) for row in rows] for rows in (texts, items))
    original_verify = decontamination._verify
    monkeypatch.setattr(
        decontamination,
        "_verify",
        lambda candidates, config: captured_candidates.append(candidates)
        or original_verify(candidates, config),
    )

    spans = find_leaked_spans(
        make_documents(spark, texts), make_benchmark(spark, items)
    )
    expected = list(brute_force(texts, items, OverlapConfig()))
    assert 10 < len(expected) < len(texts)
    assert collect_sorted_tuples(spans) == expected
    assert captured_candidates[0].count() < len(texts) * len(items) / 4
    assert not any(
        operator in plan_of(spans)
        for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_rejects_masks_that_can_miss_matches():
    with pytest.raises(ValueError, match="miss a window"):
        OverlapConfig(masks=("#####",))


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    items = with_conflicting_columns(
        make_benchmark(spark, [None, "", "x", *["long " * 15] * 2])
    )
    report = detect_contamination(docs, items)
    assert collect_sorted_tuples(report, "doc_id") == collect_sorted_tuples(
        docs, "doc_id"
    )
    assert collect_sorted_tuples(report.where("contaminated OR leaked_words > 0")) == [
        (7, True, 60_000, ((0, 60_000, 3),))
    ]
    assert collect_sorted_tuples(
        drop_contaminated(docs, items)
    ) == collect_sorted_tuples(docs.where("NOT doc_id <=> 7"))
    assert collect_sorted_tuples(
        drop_contaminated(docs, items.limit(0))
    ) == collect_sorted_tuples(docs)


def test_benchmark_leaks_query_finds_quoted_items_without_python_udfs(
    spark, corpus_dir
):
    report = queries.benchmark_leaks(spark, corpus_dir)
    assert not any(
        operator in plan_of(report)
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
    items = [
        " ".join(split(item["text"])) for item in table_rows(corpus_dir, "benchmark")
    ]
    texts = {
        doc["doc_id"]: " ".join(split(doc["text"]))
        for doc in table_rows(corpus_dir, "documents")
    }
    flagged_ids = {row.doc_id for row in report.collect() if row.contaminated}
    assert {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    } <= flagged_ids
    assert flagged_ids and all(
        any(item[:40] in texts[doc_id] or item[-40:] in texts[doc_id] for item in items)
        for doc_id in flagged_ids
    )
