"""Test hotspot statistics against Python reference implementations."""

import math
import random
from collections import defaultdict
from itertools import combinations, product
from statistics import NormalDist

import numpy as np
import pyarrow.parquet as pq
import pytest

from gridwright.hotspots import patterns, significance
from gridwright.hotspots.autocorrelation import morans_i
from gridwright.hotspots.cube import Cube
from gridwright.hotspots.scores import Population, top_k_hotspots
from gridwright.plans.shaping import create_local_table
from gridwright.queries import hotspots, hotspots_sql, inputs_sql, trips
from tests.exact_geometry import components
from tests.helpers import (
    assert_same_rows,
    session_settings,
    sql_rows,
    collect_sorted_tuples,
)

AXES = range(-6, 6), range(40, 50), range(1, 9)


def cell_neighbourhood(cell):
    return list(product(*((index - 1, index, index + 1) for index in cell)))


def skewed_counts(seed):
    """Generate mostly small counts, with one peak inside the cube and one at a corner."""
    rng = random.Random(seed)
    counts = {
        cell: int(rng.paretovariate(1.2))
        for cell in product(*AXES)
        if rng.random() < 0.4
    }
    return {
        **counts,
        **dict.fromkeys(cell_neighbourhood((1, 44, 4)), 400),
        (-6, 40, 1): 900,
    }


def make_cube(spark, counts, axes=AXES):
    cells = create_local_table(
        spark,
        [(*cell, n) for cell, n in counts.items()],
        "cx int, cy int, step int, value bigint",
    )
    return Cube.from_counts(cells, axes)


def all_scores(tables):
    """Return the reference (n_trips, z) values keyed by (cx, cy, day)."""
    return {row[:3]: row[3:] for row in sql_rows(tables, hotspots_sql.FULL_CUBE_SCORES)}


@pytest.mark.parametrize("with_empty_cells", [True, False])
@pytest.mark.parametrize(
    "refunds", [{}, {(3, 44, 4): -9000, (-2, 47, 7): -700}], ids=["counts", "negative"]
)
def test_top_k_hotspots_match_reference(spark, any_size, with_empty_cells, refunds):
    counts = skewed_counts(1) | refunds
    cells = set(product(*AXES))
    values = np.array(
        [counts.get(cell, 0) for cell in (cells if with_empty_cells else counts)]
    )
    n, scores = len(values), {}
    for cell in counts:
        local_counts = [
            counts.get(other, 0) for other in cell_neighbourhood(cell) if other in cells
        ]
        std_error = values.std() * math.sqrt(
            len(local_counts) * (n - len(local_counts)) / (n - 1)
        )
        scores[cell] = float(
            (sum(local_counts) - values.mean() * len(local_counts)) / std_error
        )
    top_cells = sorted(
        scores, key=lambda cell: (-scores[cell], cell[2], cell[0], cell[1])
    )[:20]

    cube = make_cube(spark, counts)
    actual = collect_sorted_tuples(
        top_k_hotspots(cube, 20, Population.of(cube, with_empty_cells)),
        "place",
        "cx",
        "cy",
        "step",
        "z",
    )
    assert_same_rows(
        actual, [(rank, *cell, scores[cell]) for rank, cell in enumerate(top_cells, 1)]
    )


def test_uniform_counts_have_no_hotspots_and_large_counts_do_not_overflow(spark):
    assert top_k_hotspots(
        make_cube(spark, dict.fromkeys(product(*AXES), 3)), 5
    ).isEmpty()
    counts = skewed_counts(2)
    base_cube = make_cube(spark, counts)
    scaled_cube = make_cube(spark, {cell: n * 10**12 for cell, n in counts.items()})
    columns = "place", "cx", "cy", "step", "z"
    assert_same_rows(
        collect_sorted_tuples(top_k_hotspots(scaled_cube, 5), *columns),
        collect_sorted_tuples(top_k_hotspots(base_cube, 5), *columns),
    )


def test_approx_hotspots_are_independent_of_input_splits(spark, data_root, tmp_path):
    pq.write_table(
        pq.read_table(data_root / "sf0.01" / "taxi_trips.parquet"),
        tmp_path / "taxi_trips.parquet",
        1000,
    )
    expected = collect_sorted_tuples(hotspots.approx_hotspots(spark, str(tmp_path)))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "50000"}):
        assert (
            collect_sorted_tuples(hotspots.approx_hotspots(spark, str(tmp_path)))
            == expected
            != []
        )


def test_morans_i_matches_definition(spark):
    counts = skewed_counts(3)
    cells = np.array(list(product(*AXES)))
    expected = []
    values = np.array([counts.get(cell, 0) for cell in product(*AXES)])
    n = len(cells)
    deviations = values - values.mean()
    distances = np.abs(cells[:, None] - cells).max(axis=2)
    for radius in range(1, 6):
        weights = (0 < distances) & (distances <= radius)
        weight_sum = int(weights.sum())
        degree_sq_sum = int((weights.sum(axis=1) ** 2).sum())
        mean = -1 / (n - 1)
        moran = float(
            n
            * (deviations @ weights @ deviations)
            / (weight_sum * deviations @ deviations)
        )
        variance = (
            2 * n * n * weight_sum - 4 * n * degree_sq_sum + 3 * weight_sum**2
        ) / ((n * n - 1) * weight_sum**2) - mean**2
        expected.append(
            (radius, weight_sum, moran, (moran - mean) / math.sqrt(variance))
        )
    assert_same_rows(
        morans_i(make_cube(spark, counts), range(1, 6)).collect(), expected
    )
    assert morans_i(make_cube(spark, {}), range(1, 6)).isEmpty()


def test_significant_cells(spark, tables):
    scores = all_scores(tables)
    ranked = sorted(
        (1 - NormalDist().cdf(z), cell, z) for cell, (_, z) in scores.items()
    )
    confidences = {}
    for confidence, fdr in ((90, 0.10), (95, 0.05), (99, 0.01)):
        threshold = max(
            (p for k, (p, _, _) in enumerate(ranked, 1) if p <= fdr * k / len(ranked)),
            default=-1,
        )
        confidences |= {
            (*cell, z): confidence for p, cell, z in ranked if p <= threshold
        }
    actual = hotspots.hotspot_significance(spark, str(tables)).collect()
    assert_same_rows(
        actual, [(*key, confidence) for key, confidence in confidences.items()]
    )


def test_permutation_p_values_match_exact_enumeration(spark):
    axes = range(4), range(3), range(1)
    counts = {(0, 0, 0): 9, (1, 0, 0): 5, (1, 1, 0): 1, (3, 2, 0): 2, (2, 2, 0): 4}
    cells, n_permutations = list(product(*axes)), 3999
    actual = collect_sorted_tuples(
        significance.permutation_test(make_cube(spark, counts, axes), n_permutations)
    )
    assert [row[:3] for row in actual] == sorted(counts)
    for *cell, neighbour_sum, p_value in actual:
        other_counts = {
            other: counts.get(other, 0) for other in cells if other != tuple(cell)
        }
        neighbours = [
            other_counts[other]
            for other in cell_neighbourhood(cell)
            if other in other_counts
        ]
        expected_p = np.mean(
            [
                sum(sample) >= sum(neighbours)
                for sample in combinations(other_counts.values(), len(neighbours))
            ]
        )
        assert neighbour_sum == sum(neighbours)
        assert p_value == pytest.approx(
            expected_p,
            abs=4 * math.sqrt(expected_p * (1 - expected_p) / n_permutations)
            + 1 / n_permutations,
        )


def test_permutation_p_values_on_monthly_trips(spark, tables):
    counts = {cell: n for cell, (n, _) in all_scores(tables).items()}
    actual = collect_sorted_tuples(
        hotspots.hotspot_permutation_test(spark, str(tables))
    )
    assert [row[:3] for row in actual] == sorted(
        cell for cell, n in counts.items() if n
    )
    # With this many cells, the error from sampling with replacement is negligible.
    simulated_sums = (
        np.random.default_rng(3)
        .choice(list(counts.values()) or [0], (26, 50_000))
        .cumsum(axis=0)
    )
    for *cell, neighbour_trips, p_value in actual:
        neighbours = [
            counts[other]
            for other in cell_neighbourhood(cell)
            if other in counts and other != tuple(cell)
        ]
        expected_p = np.mean(simulated_sums[len(neighbours) - 1] >= sum(neighbours))
        assert neighbour_trips == sum(neighbours)
        assert 0.001 <= p_value <= 1
        assert (
            abs(p_value - expected_p)
            <= 5 * math.sqrt(expected_p * (1 - expected_p) / 999) + 0.006
        )


def test_hotspot_regions_match_connected_components(spark, tables):
    hot_cells = {
        (day, cx, cy): value
        for (cx, cy, day), value in all_scores(tables).items()
        if value[1] >= 1.96
    }
    edges = [
        (cell, other)
        for cell in hot_cells
        for other in cell_neighbourhood(cell)
        if other in hot_cells
    ]
    regions = defaultdict(list)
    for cell, root in components(hot_cells, edges).items():
        regions[root].append(cell)
    expected = [
        (
            *root,
            max(cells)[0],
            len(cells),
            sum(hot_cells[cell][0] for cell in cells),
            max(hot_cells[cell][1] for cell in cells),
        )
        for root, cells in regions.items()
    ]
    assert_same_rows(hotspots.hotspot_regions(spark, str(tables)).collect(), expected)


def test_label_patterns_classifies_typical_series(spark):
    increasing_scores = [2 + step / 4 for step in range(20)]
    hot_series = {
        "new": [0] * 18 + [3, 4],
        "intensifying": increasing_scores,
        "fading": increasing_scores[::-1],
        "persistent": [3, 4] * 10,
        "sporadic": [0, 3] * 10,
        "former": [3] * 12 + [0] * 8,
    }
    cases = {
        **{f"{kind} hot spot": series for kind, series in hot_series.items()},
        **{
            f"{kind} cold spot": [-z for z in series]
            for kind, series in hot_series.items()
        },
        "no pattern": [1, -1] * 10,
    }
    labelled = patterns.label_patterns(
        create_local_table(spark, cases.items(), "name string, series array<double>")
    )
    assert collect_sorted_tuples(labelled, "name", "pattern") == [
        (name, name) for name in sorted(cases)
    ]


def test_emerging_hotspot_patterns_on_monthly_trips(spark, tables):
    series = defaultdict(list)
    for (cx, cy, _), (_, z) in sorted(all_scores(tables).items()):
        series[cx, cy].append(z)
    actual = hotspots.emerging_hotspot_patterns(spark, str(tables)).collect()
    assert sorted((row.cx, row.cy) for row in actual) == sorted(series)
    for row in actual:
        significant = [z for z in series[row.cx, row.cy] if abs(z) >= 1.96]
        assert (row.hot_days, row.cold_days) == (
            sum(z > 0 for z in significant),
            sum(z < 0 for z in significant),
        )
        assert row.last_z == pytest.approx(series[row.cx, row.cy][-1])
        expected_suffix = (
            "no pattern"
            if not significant
            else "hot spot" if significant[-1] > 0 else "cold spot"
        )
        assert row.pattern.endswith(expected_suffix)


def test_approx_hotspots_are_close_to_exact_results(spark, data_root):
    tables = data_root / "sf0.1"
    scores = {cell: z for cell, (n, z) in all_scores(tables).items() if n}
    actual = collect_sorted_tuples(hotspots.approx_hotspots(spark, str(tables)))
    top_50_cutoff = sorted(scores.values())[-50]
    assert actual == collect_sorted_tuples(hotspots.approx_hotspots(spark, str(tables)))
    assert [row[0] for row in actual] == list(range(1, 51))
    for _, cx, cy, day, estimate in actual:
        assert estimate == pytest.approx(scores[cx, cy, day], rel=0.25)
        assert scores[cx, cy, day] >= 0.8 * top_50_cutoff


def test_distinct_position_estimates(spark, tables):
    exact_counts_sql = f"""SELECT coalesce(ts::DATE::TEXT, 'all'), count(*), count(DISTINCT (x, y))
        FROM {inputs_sql.trip_ends()} WHERE ts IS NOT NULL GROUP BY ROLLUP (ts::DATE) ORDER BY 1"""
    actual = collect_sorted_tuples(trips.approx_distinct_positions(spark, str(tables)))
    expected = sql_rows(tables, exact_counts_sql)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        abs(estimate - exact) <= 0.05 * exact + 2
        for (*_, estimate), (*_, exact) in zip(actual, expected)
    )
