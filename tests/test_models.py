"""Test clustering against brute force, and trained models against their baselines on held-out rows."""

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from gridwright.geometry import Box
from gridwright.models.categories import predict_categories
from gridwright.models.centres import find_centres
from gridwright.models.demand import DemandModel
from gridwright.models.density_clusters import find_clusters
from gridwright.plans.shaping import create_local_table
from gridwright.queries import inputs_sql, models
from gridwright.queries.inputs import NEAR_RADIUS
from gridwright.taxi import STUDY_AREA
from tests.exact_geometry import components
from tests.helpers import make_points, sql_rows, collect_sorted_tuples
from tests.random_shapes import skewed_points


def brute_force_clusters(points, radius, min_points):
    """Run brute-force DBSCAN on (id, x, y) rows and return (id, kind, cluster_id) rows."""
    ids = np.array([row[0] for row in points])
    positions = np.array([row[1:] for row in points], float)
    neighbours_by_id = {
        n: ids[np.hypot(*(positions - (x, y)).T) < radius].tolist()
        for n, x, y in points
    }
    core_ids = {
        n for n, neighbours in neighbours_by_id.items() if len(neighbours) >= min_points
    }
    cluster_by_id = components(
        core_ids,
        (
            (n, other)
            for n in core_ids
            for other in neighbours_by_id[n]
            if other in core_ids
        ),
    )
    rows = []
    for n, neighbours in sorted(neighbours_by_id.items()):
        cluster_id = min(
            (cluster_by_id[other] for other in neighbours if other in core_ids),
            default=None,
        )
        rows.append(
            (
                n,
                (
                    "core"
                    if n in core_ids
                    else "noise" if cluster_id is None else "border"
                ),
                cluster_id,
            )
        )
    return rows


def test_clustering_handles_long_chains_hotspots_and_ties(spark, any_size):
    rng = random.Random(1)
    chain = [(30 + n / 4, 30) for n in range(400)]
    blobs = [
        (50 + 1.6 * (n % 9) + rng.random() * 0.7, rng.random() * 0.7)
        for n in range(150)
    ]
    positions = skewed_points(2, 900) + chain + blobs
    rng.shuffle(positions)
    expected = brute_force_clusters(
        [(n, *point) for n, point in enumerate(positions)], 1.0, 4
    )
    assert {kind for _, kind, _ in expected} == {"core", "border", "noise"}
    assert (
        collect_sorted_tuples(
            find_clusters(make_points(spark, positions), "id", 1.0, 4),
            "id",
            "kind",
            "cluster_id",
        )
        == expected
    )


def test_adjacent_clusters_merge_only_when_a_pair_is_within_radius(spark, any_size):
    def make_parallel_lines(x):
        """Return points on two diagonal lines 1.004 apart, each within a single cell."""
        steps = np.linspace(-0.2, 0.2, 151)
        return [
            (x + offset + step, offset - step) for offset in (0, 0.71) for step in steps
        ]

    positions = [*make_parallel_lines(0), *make_parallel_lines(10), (10.004, 0.004)]
    expected = brute_force_clusters(
        [(n, *point) for n, point in enumerate(positions)], 1.0, 4
    )
    assert {cluster_id for *_, cluster_id in expected} == {0, 151, 302}
    assert (
        collect_sorted_tuples(
            find_clusters(make_points(spark, positions), "id", 1.0, 4),
            "id",
            "kind",
            "cluster_id",
        )
        == expected
    )


def test_landmark_clusters_match_brute_force(spark, tables):
    landmarks = sql_rows(tables, f"SELECT point_id, x, y FROM {inputs_sql.LANDMARKS}")
    assert collect_sorted_tuples(
        models.density_clusters(spark, str(tables))
    ) == brute_force_clusters(landmarks, NEAR_RADIUS, 5)


def test_one_centre_per_position_when_k_exceeds_distinct_positions(spark):
    points = make_points(spark, [(0.1, 0.7)] * 30 + [(0.1, 0.7000001), (0.9, 0.2)])
    expected = [(0, 0.1, 0.7, 30, 0), (1, 0.1, 0.7000001, 1, 0), (2, 0.9, 0.2, 1, 0)]
    assert collect_sorted_tuples(find_centres(points, Box(0, 0, 1, 1), 5)) == expected


def test_centres_are_independent_of_partitioning(spark):
    points = make_points(spark, skewed_points(3, 500)[:500])
    extent = Box(-20, -20, 20, 20)
    centres = [
        collect_sorted_tuples(
            find_centres(points.repartition(n), extent, 6).drop("cost")
        )
        for n in (1, 7)
    ]
    assert centres[0] == centres[1]


def test_pickup_centres_converge_and_outperform_uniform_grid(spark, tables):
    pickups = np.array(
        sql_rows(tables, f"SELECT x, y FROM {inputs_sql.trip_ends()}")
    ).reshape(-1, 2)
    result = collect_sorted_tuples(models.pickup_centres(spark, str(tables)))
    assert [row[0] for row in result] == list(
        range(min(20, len(np.unique(pickups, axis=0))))
    )
    if not result:
        return

    def compute_inertia(labels):
        return sum(
            pickups[labels == label].var(axis=0).sum() * size
            for label, size in Counter(labels).items()
        )

    centres = [row[1:3] for row in result]
    squared_distances = ((pickups[:, None] - centres) ** 2).sum(axis=2)
    labels = squared_distances.argmin(axis=1)
    cost = squared_distances.min(axis=1)
    assert centres == sorted(centres)
    assert [row[3] for row in result] == np.bincount(labels).tolist()
    assert [row[4] for row in result] == pytest.approx(np.bincount(labels, cost))
    assert compute_inertia(labels) >= 0.98 * cost.sum()
    min_xy, max_xy = np.reshape(STUDY_AREA, (2, 2))
    assert cost.sum() <= compute_inertia(
        np.minimum(((pickups - min_xy) / (max_xy - min_xy) * (5, 4)) // 1, (4, 3))
        @ (4, 1)
    )


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    days = [date(2015, 1, 1) + timedelta(n) for n in range(31)]
    seasonal_counts = {
        (day, slot): (300 if day.weekday() >= 5 else 100) * (slot + 1)
        for day in days
        for slot in range(4)
    }

    def fit_and_forecast(counts):
        rows = [(0, 0, day, slot, n) for (day, slot), n in counts.items()]
        demand = create_local_table(
            spark, rows, "cx int, cy int, date date, slot int, actual bigint"
        )
        model = DemandModel.fit(demand, days[0], days[23])
        return collect_sorted_tuples(
            model.forecast(days[24], days[30]), "date", "slot", "predicted"
        )

    counts_with_outlier = {**seasonal_counts, (days[8], 1): 20_000}
    predicted = fit_and_forecast(counts_with_outlier)
    assert predicted == fit_and_forecast({**counts_with_outlier, (days[27], 0): 99_999})
    assert len(predicted) == 7 * 4
    assert all(
        value == pytest.approx(seasonal_counts[day, slot], rel=0.25)
        for day, slot, value in predicted
    )


@pytest.mark.parametrize(
    ("scale", "allowed_share"), [("sf0.001", 1.2), ("sf0.01", 1.2), ("sf0.1", 0.6)]
)
def test_forecast_error_relative_to_mean_baseline(
    spark, data_root, scale, allowed_share
):
    counts_sql = f"""SELECT (cx, cy, day(ts), hour(ts) // 6), count(*) FROM {inputs_sql.trip_ends()}
        WHERE ts >= '2015-01-01' AND ts < '2015-02-01' GROUP BY ALL"""
    counts = dict(sql_rows(data_root / scale, counts_sql))
    training_totals = Counter()
    for (cx, cy, day, _), n in counts.items():
        if day <= 24:
            training_totals[cx, cy] += n
    keys = [
        (*cell, day, slot)
        for cell in sorted(training_totals)
        for day in range(25, 32)
        for slot in range(4)
    ]
    result = collect_sorted_tuples(
        models.cell_demand_forecast(spark, str(data_root / scale))
    )
    assert [row[:5] for row in result] == [(*key, counts.get(key, 0)) for key in keys]
    assert min(row[5] for row in result) >= 0
    baseline_error = sum(
        (training_totals[cx, cy] / 96 - actual) ** 2
        for cx, cy, _, _, actual, _ in result
    )
    assert (
        sum((predicted - actual) ** 2 for *_, actual, predicted in result)
        <= allowed_share * baseline_error
    )


def test_prediction_is_null_without_training_data(spark):
    points = create_local_table(
        spark, [(1, 0.0, 0.0, "park")], "id bigint, x double, y double, category string"
    )
    assert collect_sorted_tuples(
        predict_categories(points.limit(0), points, "id", "category"), "id", "predicted"
    ) == [(1, None)]


def test_category_model_is_at_least_as_accurate_as_nearest_neighbour_baseline(
    spark, tables
):
    landmarks = sql_rows(
        tables,
        f"SELECT point_id, category, (x, y) FROM {inputs_sql.LANDMARKS} ORDER BY point_id",
    )
    training = [row for row in landmarks if row[0] % 5 and row[1] is not None]
    targets = [row for row in landmarks if row[0] % 5 == 0 or row[1] is None]
    result = collect_sorted_tuples(models.landmark_category_model(spark, str(tables)))
    assert [row[:2] for row in result] == [row[:2] for row in targets]
    assert {predicted for *_, predicted in result} <= {
        category for _, category, _ in training
    }

    labelled = [row for row in targets if row[1] is not None]
    positions = np.array([row[2] for row in training])
    if len(labelled) >= 1000:
        n_baseline_correct = sum(
            training[np.hypot(*(positions - point).T).argmin()][1] == category
            for _, category, point in labelled
        )
        assert (
            sum(category == predicted for _, category, predicted in result)
            >= n_baseline_correct
        )
