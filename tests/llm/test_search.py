import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from gridwright.llm import queries, queries_sql, search
from gridwright.plans.shaping import create_local_table
from tests.helpers import plan_of, collect_sorted_tuples
from tests.llm.corpus import sql_rows, with_conflicting_columns

VECTOR_SCHEMA = "id bigint, terms array<int>, weights array<bigint>"


def random_vectors(rng, count, n_terms, max_entries, weights):
    sizes = (rng.randrange(max_entries + 1) for _ in range(count))
    return [
        (n, rng.choices(range(n_terms), k=size), rng.choices(weights, k=size))
        for n, size in enumerate(sizes)
    ]


def brute_force(query_vectors, vectors, k, skip_self=True):
    def sum_weights_by_term(terms, weights):
        totals = Counter()
        for term, weight in zip(terms, weights):
            totals[term] += weight
        return totals

    candidates = [(n, sum_weights_by_term(*vector)) for n, *vector in vectors]
    for query_id, terms, weights in query_vectors:
        eligible = [
            (n, vector) for n, vector in candidates if not (skip_self and n == query_id)
        ]
        scored = sorted(
            (-sum(w * vector[t] for t, w in zip(terms, weights)), n)
            for n, vector in eligible
        )
        yield from (
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(scored[:k], 1)
        )


def to_arrow_table(vectors):
    schema = pa.schema(
        {
            "id": pa.int64(),
            "terms": pa.list_(pa.int32()),
            "weights": pa.list_(pa.int64()),
        }
    )
    return pa.table(list(map(list, zip(*vectors))), schema)


@pytest.mark.parametrize(
    ("n_terms", "filled", "weights"),
    [
        (8, 30, range(-100, 100)),
        (300, 6, range(1, 50)),
        (5, 3, [0, 1]),
        (6, 4, range(-9, 0)),
        (40, 9, range(-3, 4)),
    ],
    ids=["dense", "sparse", "ties", "negative", "mixed"],
)
def test_multi_segment_shard_search_matches_brute_force(
    monkeypatch, n_terms, filled, weights
):
    monkeypatch.setattr(search, "FIRST_SEGMENT_ROWS", 3)
    monkeypatch.setattr(search, "SEGMENT_ROWS", 40)
    rng = random.Random(n_terms)
    vectors = random_vectors(rng, 400, n_terms, filled, weights)
    query_vectors = [*vectors[::10], (-1, [0, 1], [5, 7])]
    hits = search.search_shard(
        to_arrow_table(query_vectors), to_arrow_table(rng.sample(vectors, 400)), 5, True
    ).to_pylist()
    assert [tuple(row.values()) for row in hits] == [
        (q, n, s) for q, _, n, s in brute_force(query_vectors, vectors, 5)
    ]


def test_low_weight_posting_lists_are_probed_not_traversed(monkeypatch):
    segment = search.Segment(
        to_arrow_table(
            [(n, [0], [1]) if n % 100 else (n, [0, 1], [1, 50]) for n in range(500)]
        )
    )
    postings, probed_rows = segment.postings[0], []
    monkeypatch.setattr(postings, "traverse", None)
    monkeypatch.setattr(
        postings,
        "probe",
        lambda rows: probed_rows.extend(rows) or search.Postings.probe(postings, rows),
    )
    ids, scores = segment.above([0, 1], [1, 1], 10)
    assert ids.tolist() == probed_rows == [0, 100, 200, 300, 400]
    assert set(scores) == {51}


@pytest.mark.parametrize("skip_self", [True, False])
def test_top_k_merges_results_across_shards_and_blocks(spark, skip_self):
    vectors = random_vectors(random.Random(1), 200, 10, 8, range(-4, 5)) + [
        (n, [1], [4]) for n in range(200, 300)
    ]
    df = create_local_table(spark, vectors, VECTOR_SCHEMA)
    hits = search.top_k(df.filter("id % 3 = 0"), df, 4, skip_self, shard_rows=40)
    assert collect_sorted_tuples(hits) == list(
        brute_force(vectors[::3], vectors, 4, skip_self)
    )
    assert not any(operator in plan_of(hits) for operator in ("Cartesian", "Broadcast"))


@pytest.mark.parametrize("weights", [range(-50, 50), [1]], ids=["spread", "ties"])
def test_later_waves_prune_candidates_using_current_top_k(spark, monkeypatch, weights):
    vectors = random_vectors(random.Random(2), 2000, 6, 6, weights)
    hit_counts = []
    merge = search._merge
    monkeypatch.setattr(search, "WAVE_GROWTH", 4)
    monkeypatch.setattr(
        search,
        "_merge",
        lambda hits, k: hit_counts.append(hits.count()) or merge(hits, k),
    )
    df = create_local_table(spark, vectors, VECTOR_SCHEMA)
    hits = search.top_k(df.filter("id % 200 = 0"), df, 3, shard_rows=16)
    assert collect_sorted_tuples(hits) == list(brute_force(vectors[::200], vectors, 3))
    n_queries, n_shards = 10, 125
    assert sum(hit_counts) < n_queries * n_shards * 3 / 2


def test_top_k_handles_edge_case_vectors(spark):
    rows = [
        (0, [1.0, 0.5]),
        (1, None),
        (2, [None, 1.0]),
        (3, [math.nan, 1.0]),
        (4, [-math.inf, 1.0]),
        (5, []),
    ]
    rows += [
        (6, [-0.001]),
        (7, [1.0, 0.0, 9.0]),
        (7, [1.0, 0.0, 9.0]),
        (None, [9.0, 9.0]),
    ]
    df = with_conflicting_columns(
        create_local_table(spark, rows, "vec_id bigint, embedding array<float>")
    )
    vectors = search.quantize(df, "vec_id", "embedding")
    hits = search.top_k(vectors.filter("id = 0"), vectors, 5)
    assert collect_sorted_tuples(hits) == [
        (0, 1, 7, 65536),
        (0, 2, 5, 0),
        (0, 3, 6, -256),
    ]
    assert (
        search.top_k(vectors.limit(0), vectors, 5).count()
        == search.top_k(vectors, vectors.limit(0), 5).count()
        == 0
    )


def test_query_matches_reference_sql(spark, corpus_dir):
    assert collect_sorted_tuples(
        queries.nearest_embeddings(spark, corpus_dir)
    ) == sql_rows(corpus_dir, queries_sql.NEAREST_EMBEDDINGS)
