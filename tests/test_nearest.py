"""Test nearest-neighbour queries against brute force."""

import math
import random

import pytest

from gridwright.geometry import BOUNDS, Box, Point
from gridwright.jobs.file_queries import query_store_nearest
from gridwright.operators import blocks
from gridwright.operators import nearest as one_point
from gridwright.operators import nearest_join as many_points
from gridwright.operators.blocks import MedianCuts
from gridwright.operators.nearest import (
    SMALL_SITE_LIMIT,
    nearest,
    nearest_per_point,
    with_nearest_site,
)
from gridwright.operators.nearest_join import nearest_join, snap_to_nearest
from gridwright.plans.limits import TASK_ROWS
from gridwright.queries import inputs, inputs_sql, joins, joins_sql
from gridwright.sources.spatial_store import SpatialStore
from tests import exact_geometry as exact
from tests.helpers import (
    assert_same_rows,
    make_boxes,
    make_points,
    make_polygons,
    session_settings,
    sql_rows,
    collect_sorted_tuples,
)
from tests.random_shapes import mixed_size_boxes, skewed_points, lattice_polygon


def distance(box, point):
    dx = max(box[0] - point[0], 0, point[0] - box[2])
    dy = max(box[1] - point[1], 0, point[1] - box[3])
    return math.sqrt(dx * dx + dy * dy)


def brute_force(positions, boxes, k):
    """Return (query_id, rank, target_id, distance) rows for the k boxes nearest to each position."""
    rows = []
    for query_id, point in enumerate(positions):
        ranked = sorted(
            (distance(box, point), target_id) for target_id, box in enumerate(boxes)
        )
        rows += [
            (query_id, rank, target_id, dist)
            for rank, (dist, target_id) in enumerate(ranked[:k], 1)
        ]
    return rows


@pytest.mark.parametrize("k", [1, 7])
def test_point_knn_join_matches_brute_force(spark, any_size, k):
    query_points = skewed_points(1, 150) + [(-500, 300)]
    targets = skewed_points(2, 400)
    result = nearest_join(
        make_points(spark, query_points, "query"),
        make_points(spark, targets),
        k,
        "query",
        "id",
    )
    assert_same_rows(
        result.collect(), brute_force(query_points, [point * 2 for point in targets], k)
    )


def test_box_knn_join_matches_brute_force(spark, any_size):
    query_points = skewed_points(3, 120)
    targets = make_boxes(spark, mixed_size_boxes(4, 250))
    result = nearest_join(
        make_points(spark, query_points, "query"), targets, 9, "query", "id"
    )
    assert_same_rows(
        result.collect(),
        brute_force(
            query_points,
            [row[1:] for row in collect_sorted_tuples(targets, "id", *BOUNDS)],
            9,
        ),
    )


@pytest.mark.parametrize("targets", [[], [(1, 1)], [(1, 1), (1, 1), (9, 9)]])
def test_knn_join_with_fewer_than_k_targets(spark, targets):
    query_points = [(0, 0), (8, 8)]
    result = nearest_join(
        make_points(spark, query_points, "query"),
        make_points(spark, targets),
        5,
        "query",
        "id",
    )
    assert_same_rows(
        result.collect(), brute_force(query_points, [point * 2 for point in targets], 5)
    )


def test_blocks_stay_balanced_with_skewed_coordinates(spark):
    points = spark.range(60_000).selectExpr(
        "id", "IF(id % 3 = 0, 5D, 10 * rand(1)) AS x", "rand(2) AS y"
    )
    with session_settings(spark, {TASK_ROWS: "2000"}):
        partitioned_df = MedianCuts.fitted_to(points, "id", 60_000).with_block(points)
    assert (
        max(size for _, size in partitioned_df.groupBy("block").count().collect())
        <= 4000
    )


def test_oversized_blocks_are_split_beyond_max_sampled_depth(spark, monkeypatch):
    query_points = skewed_points(1, 60)
    targets = skewed_points(2, 500)
    block_stats = []
    original_directory = many_points._directory
    monkeypatch.setattr(blocks, "MAX_DEPTH", 1)
    monkeypatch.setattr(
        many_points,
        "_directory",
        lambda *args: block_stats.append(args[1]) or original_directory(*args),
    )
    with session_settings(
        spark, {TASK_ROWS: "20", "spark.sql.optimizer.windowGroupLimitThreshold": "2"}
    ):
        result = nearest_join(
            make_points(spark, query_points, "query"),
            make_points(spark, targets),
            4,
            "query",
            "id",
        ).collect()
    assert_same_rows(
        result, brute_force(query_points, [point * 2 for point in targets], 4)
    )
    assert max(block_stats[0]["n"].to_pylist()) == 20


def test_polygons_are_pruned_before_computing_exact_distances(
    spark, data_root, tmp_path, monkeypatch
):
    parcels = inputs.parcels(spark, str(data_root / "sf0.1"))
    candidate_counts = []
    original_with_distance = one_point.with_distance
    monkeypatch.setattr(
        one_point,
        "with_distance",
        lambda *args: candidate_counts.append(args[0].count())
        or original_with_distance(*args),
    )
    assert nearest(parcels, inputs.QUERY_POINT, 1000, "parcel_id").count() == 1000
    assert candidate_counts[0] < parcels.count() / 10
    candidates = SpatialStore.write(
        parcels, "parcel_id", str(tmp_path), min_files=16
    ).around([inputs.QUERY_POINT], 1000)
    assert 1000 <= candidates.count() < 2000 and len(candidates.inputFiles()) <= 6


def test_snaps_points_to_nearest_polygon(spark, any_size):
    rng = random.Random(5)
    shapes = [
        lattice_polygon(rng, rng.randint(-20, 20), rng.randint(-20, 20))
        for _ in range(45)
    ] * 2
    query_points, expected = skewed_points(6, 40), []
    for query_id, point in enumerate(query_points):
        distances = [exact.distance(rings, point) for rings in shapes]
        min_distance = min(distances)
        expected.append(
            (
                query_id,
                next(
                    n
                    for n, dist in enumerate(distances)
                    if dist <= min_distance + 1e-12
                ),
                min_distance,
            )
        )
    result = snap_to_nearest(
        make_points(spark, query_points, "query"),
        make_polygons(spark, shapes),
        "query",
        "id",
    )
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize("pushed_down_up_to", ["1000", "2"])
def test_nearest_per_point_matches_brute_force(spark, pushed_down_up_to):
    query_points = [Point(2, 2), Point(-30, 7)]
    targets = skewed_points(7, 200)
    expected = brute_force(query_points, [point * 2 for point in targets], 10)
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": pushed_down_up_to}
    ):
        result = nearest_per_point(make_points(spark, targets), query_points, 10, "id")
        assert_same_rows(
            collect_sorted_tuples(result, "query_no", "place", "id", "dist"), expected
        )


@pytest.mark.parametrize("n_sites", [SMALL_SITE_LIMIT, 500])
def test_nearest_site_matches_brute_force(spark, n_sites):
    positions = skewed_points(8, 200)
    sites = [Point(*site) for site in skewed_points(9, n_sites)[:n_sites]]
    expected = [
        (n, site)
        for n, _, site, _ in brute_force(positions, [site * 2 for site in sites], 1)
    ]
    assert (
        collect_sorted_tuples(
            with_nearest_site(make_points(spark, positions), sites), "id", "site"
        )
        == expected
    )


def test_spatial_store_prunes_files(spark, tmp_path):
    lattice = spark.range(10_000).selectExpr(
        "id", "double(id % 100) AS x", "double(id div 100) AS y"
    )
    SpatialStore.write(lattice, "id", str(tmp_path), min_files=16)
    store = SpatialStore.open(spark, str(tmp_path))
    query_point = Point(3, 3)
    assert len(store.meeting([Box(1, 1, 5, 5)]).inputFiles()) == 1
    assert store.meeting([Box(1, 1, 5, 5)]).count() == 25
    assert store.meeting([Box(200, 200, 300, 300)]).count() == 0
    assert len(store.around([query_point], 20).inputFiles()) == 1
    result = query_store_nearest(store, [query_point], 20, "id")
    assert collect_sorted_tuples(result, "place", "id") == collect_sorted_tuples(
        nearest(lattice, query_point, 20, "id"), "place", "id"
    )
    with pytest.raises(FileNotFoundError, match="has no complete version"):
        SpatialStore.open(spark, str(tmp_path / "elsewhere"))


def test_approximate_knn_join_is_within_approximation_factor(spark, tables):
    exact_distances = {
        (query_id, rank): dist
        for query_id, rank, _, dist in sql_rows(tables, joins_sql.FIVE_NEAREST_POINTS)
    }
    landmarks = {
        n: (x, y)
        for n, x, y in sql_rows(
            tables, f"SELECT point_id, x, y FROM {inputs_sql.LANDMARKS}"
        )
    }
    query_points = {
        n: (x, y)
        for n, x, y in sql_rows(tables, f"SELECT * FROM {inputs_sql.QUERY_POINTS}")
    }
    result = collect_sorted_tuples(joins.approx_knn_join(spark, str(tables)))
    assert [row[:2] for row in result] == sorted(exact_distances)
    assert len({(query_id, point_id) for query_id, _, point_id, _ in result}) == len(
        result
    )
    assert result == sorted(result, key=lambda row: (row[0], row[3], row[2]))
    for query_id, rank, point_id, dist in result:
        assert math.isclose(
            dist, math.dist(query_points[query_id], landmarks[point_id])
        )
        assert dist <= joins.KNN_APPROXIMATION_FACTOR * exact_distances[query_id, rank]
