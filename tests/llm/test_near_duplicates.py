import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gridwright.llm import queries, queries_sql
from gridwright.llm.near_duplicates import JaccardJoin, drop_near_duplicates
from gridwright.llm.parity import (
    JaccardThreshold,
    SketchTile,
    block_keys,
    folded_sketch,
)
from gridwright.llm.shingles import shingle_sets
from gridwright.plans.shaping import create_local_table
from tests.helpers import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    sql_rows,
    words,
)


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[n : n + width])
        for n in range(max(len(tokens) - width + 1, 1))
        if tokens
    )


def brute_force(texts, width, similarity):
    """Return the expected links and group rows by comparing every pair of texts."""
    sets = [shingles(text, width) for text in texts]
    threshold = Fraction(str(similarity))
    links = [
        (m, n)
        for (m, a), (n, b) in combinations(enumerate(sets), 2)
        if a and len(a & b) >= threshold * len(a | b)
    ]
    component_ids = list(range(len(texts)))
    for pair in links:
        low, high = sorted(component_ids[n] for n in pair)
        component_ids = [low if label == high else label for label in component_ids]
    return links, [(n, len(sets[n]), component_ids[n]) for n in range(len(texts))]


def apply_random_edits(rng, tokens, n_edits):
    tokens = list(tokens)
    for _ in range(n_edits):
        pos = rng.randrange(len(tokens) + 1)
        tokens[pos : pos + rng.randrange(2)] = words(rng, rng.randrange(2))
    return tokens


def make_near_duplicate_texts(rng):
    """Generate near-duplicates above and below any threshold, a chain, a large cluster, and texts sharing only boilerplate."""
    texts = [None, "", " ", "a", "A", "a b", "a  B\n", "b a"]
    for length in (6, 9, 18, 20, 34, 36, 66, 70, 130, 260):
        original = words(rng, length)
        texts += [
            " ".join(apply_random_edits(rng, original, rng.randrange(2 + length // 25)))
            for _ in range(6)
        ]
    chain = words(rng, 200)
    cluster_base = words(rng, 90)
    boilerplate = words(rng, 60)
    texts += [" ".join(chain[start : start + 80]) for start in range(0, 120, 4)]
    texts += [
        " ".join(apply_random_edits(rng, cluster_base, rng.randrange(5)))
        for _ in range(90)
    ]
    texts += [
        " ".join(boilerplate + words(rng, rng.randrange(3, 20))) for _ in range(30)
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("width", [1, 4, 5])
def test_shingle_hashing_preserves_set_and_intersection_sizes(width):
    long_words = [
        f"{'p' * n}a {'p' * n}b {'p' * n}\0 x y" for n in (7, 8, 15, 16, 31, 32, 33)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *long_words,
        "É é",
        "é é",
        "a\xa0b",
        "a\vb\fc",
        "a b c",
        "a b c d",
        "a b c d e a b c d e",
    ]
    hashed = list(shingle_sets(pa.array(["cut off", *texts])[1:], width))
    assert [len(hashes) for hashes in hashed] == [
        len(shingles(text, width)) for text in texts
    ]
    for (a, a_hashes), (b, b_hashes) in combinations(zip(texts, hashed), 2):
        assert len(np.intersect1d(a_hashes, b_hashes)) == len(
            shingles(a, width) & shingles(b, width)
        )


@pytest.mark.parametrize("similarity", [0.3, 0.8, 0.85, 1])
def test_sketches_have_no_false_negatives_at_threshold(similarity):
    threshold = JaccardThreshold(similarity)
    rng = np.random.default_rng(0)
    for union_size in [*range(1, 200), 5000]:
        diff_size = int(union_size * (1 - Fraction(str(similarity))))
        for n_small_only in (0, diff_size // 2):
            elements = rng.integers(1 << 64, size=union_size, dtype=np.uint64)
            small, large = (
                elements[: union_size - diff_size + n_small_only],
                elements[n_small_only:],
            )
            band, max_diff = threshold.bands(len(small))[-1]
            keys = [
                block_keys(hashes, band, threshold.n_blocks(band))
                for hashes in (small, large)
            ]
            assert (
                (keys[0] != keys[1]).sum()
                <= diff_size
                <= min(max_diff, dict(threshold.bands(len(large)))[band])
            )
            assert max(
                max_diff, dict(threshold.bands(len(large)))[band]
            ) < threshold.n_blocks(band)
            sketches = np.frombuffer(
                folded_sketch(small, band) + folded_sketch(large, band), np.uint8
            )
            assert list(
                SketchTile(
                    np.array([len(small), len(large)]), sketches, threshold
                ).spanning_forest()
            ) == [(0, 1)]
            assert threshold.similar(small, large)


@pytest.mark.parametrize(
    ("width", "similarity", "tile_rows"), [(4, 0.85, 2048), (5, 0.8, 6), (1, 0.4, 16)]
)
def test_links_and_groups_match_brute_force(spark, width, similarity, tile_rows):
    texts = make_near_duplicate_texts(random.Random(width))
    links, groups = brute_force(texts, width, similarity)
    join = JaccardJoin(make_documents(spark, texts), width, similarity, tile_rows)
    assert collect_sorted_tuples(join.groups()) == groups
    sets = [shingles(text, width) for text in texts]
    representatives = [
        sets.index(shingle_set) if shingle_set else n
        for n, shingle_set in enumerate(sets)
    ]
    assert collect_sorted_tuples(join.members(), "doc_id", "representative") == list(
        enumerate(representatives)
    )
    assert collect_sorted_tuples(join.links()) == [
        (a, b) for a, b in links if representatives[a] == a and representatives[b] == b
    ]


def test_threshold_is_inclusive(spark, any_size):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{n}" for n in range(n_shingles + 3))

    docs = make_documents(
        spark,
        [
            make_text("a", 100),
            make_text("a", 85),
            make_text("b", 100),
            make_text("b", 84),
        ],
    )
    assert collect_sorted_tuples(JaccardJoin(docs, 4, 0.85).groups()) == [
        (0, 100, 0),
        (1, 85, 0),
        (2, 100, 2),
        (3, 84, 3),
    ]


def test_large_cluster_is_grouped_without_verifying_all_pairs(spark, monkeypatch):
    original = words(random.Random(0), 150)
    pair_counts = []
    texts = [
        " ".join([*original[: n % 150], f"own{n}", *original[n % 150 + 1 :]])
        for n in range(1200)
    ]
    join = JaccardJoin(make_documents(spark, texts), tile_rows=400)
    verify = join._verify
    monkeypatch.setattr(
        join,
        "_verify",
        lambda pairs: pair_counts.append(pairs.distinct().count()) or verify(pairs),
    )
    assert collect_sorted_tuples(join.groups().groupBy("component_id").count()) == [
        (0, 1200)
    ]
    assert sum(pair_counts) < 15 * len(texts)


def test_skips_comparing_dissimilar_texts_with_shared_passage(spark, monkeypatch):
    # The passage has 96 shingles, so it is similar to texts that append at most 24 words.
    passage = " ".join(words(random.Random(1), 100))
    tile_counts = []
    suffix_lengths = [0, *(1 + n % 40 for n in range(1200))]
    texts = [
        " ".join([passage, *(f"own{n}x{word}" for word in range(count))])
        for n, count in enumerate(suffix_lengths)
    ]
    join = JaccardJoin(make_documents(spark, texts), tile_rows=50)
    compare = join._compare
    monkeypatch.setattr(
        join,
        "_compare",
        lambda tiles: tile_counts.append(tiles.count()) or compare(tiles),
    )
    assert collect_sorted_tuples(join.groups()) == [
        (n, 96 + count, 0 if count <= 24 else n)
        for n, count in enumerate(suffix_lengths)
    ]
    assert tile_counts[-1] == 0


def test_deduplicates_edge_case_documents(spark):
    docs = make_edge_case_documents(spark)
    expected = [
        (n, len(shingles(text, 5)), n) for n, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(100, 1, 100)] * 2
    assert collect_sorted_tuples(JaccardJoin(docs).groups()) == expected
    assert collect_sorted_tuples(drop_near_duplicates(docs)) == collect_sorted_tuples(
        docs.distinct()
    )


def test_texts_with_same_id_are_treated_as_one_document(spark):
    text_a, text_z = (" ".join(f"{letter}{n}" for n in range(54)) for letter in "az")
    rows = [
        (0, text_a),
        (1, text_a),
        (1, text_z),
        (1, None),
        (2, f"{text_z} more"),
        (3, None),
        (3, None),
    ]
    docs = create_local_table(spark, rows, "doc_id bigint, text string")
    assert collect_sorted_tuples(JaccardJoin(docs).groups()) == [
        (0, 50, 0),
        *[(1, 50, 1)] * 3,
        (2, 51, 1),
        *[(3, 0, 3)] * 2,
    ]
    assert collect_sorted_tuples(drop_near_duplicates(docs)) == [
        (0, text_a),
        (1, text_z),
        (3, None),
    ]


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = sql_rows(corpus_dir, queries_sql.NEAR_DUPLICATE_GROUPS)
    assert (
        collect_sorted_tuples(queries.near_duplicate_groups(spark, corpus_dir))
        == expected
    )
