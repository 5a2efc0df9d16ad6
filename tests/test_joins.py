"""Test point and box joins against brute force, using mixed-size shapes and a third of the rows at one location."""

import math
from itertools import combinations, product

import pytest
from pyspark.sql.functions import expr

from gridwright.geometry import BOUNDS
from gridwright.operators import window_totals
from gridwright.operators.joins import (
    distance_join,
    overlapping_boxes,
    spatial_join,
    square_join,
    find_unmatched,
)
from gridwright.operators.layers import buffer
from gridwright.operators.profiles import profile_layers
from gridwright.queries import inputs_sql, joins
from gridwright.queries.inputs import NEAR_RADIUS
from tests.exact_geometry import bounds_meet
from tests.helpers import (
    make_boxes,
    plan_of,
    make_points,
    make_polygons,
    ring,
    sql_rows,
    collect_sorted_tuples,
)
from tests.random_shapes import mixed_size_boxes, skewed_points


def holds(box, point):
    return bounds_meet(box, (*point, *point))


def contains(outer, inner):
    return holds(outer, inner[:2]) and holds(outer, inner[2:])


def collect_bounds_with_ids(boxes):
    return [
        (box_id, bounds)
        for box_id, *bounds in collect_sorted_tuples(boxes, "id", *BOUNDS)
    ]


def test_point_in_box_join_matches_brute_force(spark, any_size):
    positions = skewed_points(1, 300)
    windows = make_boxes(spark, mixed_size_boxes(2, 150))
    points = make_points(spark, positions)
    pairs = [
        (i, j)
        for i, box in collect_bounds_with_ids(windows)
        for j, point in enumerate(positions)
        if holds(box, point)
    ]
    assert collect_sorted_tuples(spatial_join(points, windows), "w_id", "id") == pairs

    points_by_window = [
        [positions[j] for i, j in pairs if i == window_id] for window_id in range(150)
    ]
    counts = window_totals.count_points_in_boxes(points, windows)
    assert collect_sorted_tuples(counts, "id", "n_points", "n_positions") == [
        (i, len(pts), len(set(pts))) for i, pts in enumerate(points_by_window)
    ]

    matched_ids = {j for i, j in pairs if i > 100}
    unmatched_df = find_unmatched(points, windows.filter("id > 100"), "id")
    assert collect_sorted_tuples(unmatched_df) == [
        (j, *position) for j, position in enumerate(positions) if j not in matched_ids
    ]
    assert "Inner" not in plan_of(unmatched_df)
    assert any_size == "large" or "hashpartitioning(_cell" not in plan_of(unmatched_df)


@pytest.mark.parametrize(
    ("predicate", "brute_force"), [("contains", contains), ("meets", bounds_meet)]
)
def test_box_join_matches_brute_force(spark, any_size, predicate, brute_force):
    objects = make_boxes(spark, mixed_size_boxes(3, 200))
    windows = make_boxes(spark, mixed_size_boxes(4, 120))
    pairs = product(collect_bounds_with_ids(windows), collect_bounds_with_ids(objects))
    expected = [(i, j) for (i, window), (j, box) in pairs if brute_force(window, box)]
    assert (
        collect_sorted_tuples(spatial_join(objects, windows, predicate), "w_id", "id")
        == expected
    )


def test_overlap_self_join_with_mostly_duplicate_boxes(spark, any_size):
    boxes = make_boxes(spark, mixed_size_boxes(5, 60) + [(1, 1, 2, 3)] * 90)
    expected = [
        (i, j)
        for (i, a), (j, b) in combinations(collect_bounds_with_ids(boxes), 2)
        if bounds_meet(a, b)
    ]
    assert (
        collect_sorted_tuples(overlapping_boxes(boxes, "id"), "id", "other_id")
        == expected
    )


def test_distance_joins_match_brute_force(spark, any_size):
    positions = skewed_points(6, 200)
    centre_positions = skewed_points(7, 600)
    points = make_points(spark, positions)
    centres = make_points(spark, centre_positions)
    pairs = [
        (i, j, a, b)
        for (i, a), (j, b) in product(enumerate(centre_positions), enumerate(positions))
    ]
    exclusive_df = distance_join(points, centres, 2.5)
    inclusive_df = distance_join(points, centres, 2.5, include_rim=True)
    assert collect_sorted_tuples(exclusive_df, "w_id", "id") == [
        (i, j) for i, j, a, b in pairs if math.dist(a, b) < 2.5
    ]
    assert collect_sorted_tuples(inclusive_df, "w_id", "id") == [
        (i, j) for i, j, a, b in pairs if math.dist(a, b) <= 2.5
    ]
    in_square = [
        (i, j) for i, j, a, b in pairs if max(abs(a[0] - b[0]), abs(a[1] - b[1])) <= 2.5
    ]
    assert (
        collect_sorted_tuples(square_join(points, centres, 2.5), "w_id", "id")
        == in_square
    )


def test_distance_join_avoids_pairwise_comparison_of_hotspots_just_out_of_range(spark):
    def make_hotspot(x, y):
        return spark.range(300_000).selectExpr(
            "id", f"IF(id = 0, 0.5D, {x}D) AS x", f"IF(id = 0, 0.5D, {y}D) AS y"
        )

    assert (
        distance_join(make_hotspot(0, 0), make_hotspot(0.9, 0.9), 1.0).count()
        == 2 * 300_000 - 1
    )


def test_deduplication_distinguishes_polygons_with_equal_bounds(spark):
    lower = [ring((0, 0), (4, 0), (0, 4))]
    upper = [ring((4, 4), (4, 0), (0, 4))]
    windows = make_polygons(spark, [lower, upper] * 50)
    points = make_points(spark, [(1, 1), (3, 3), (2, 2)])
    pairs = spatial_join(points, windows)
    assert collect_sorted_tuples(pairs, "w_id", "id") == [
        (n, n % 2) for n in range(100)
    ]
    assert pairs.columns == spatial_join(points, windows.limit(2)).columns


def test_profiles_report_size_classes_and_duplication(spark):
    distinct_df = buffer(
        spark.range(9000).selectExpr("id", "double(id) AS x", "0D AS y"), 0.75
    )
    skewed_df = buffer(distinct_df.withColumn("x", expr("IF(id % 3 = 0, 0D, x)")), 0.75)
    distinct_profile, skewed_profile = profile_layers(distinct_df, skewed_df)
    assert [
        (size_class.exponent, size_class.n_rows)
        for size_class in distinct_profile.size_classes
    ] == [(1, 9000)]
    assert distinct_profile.mean_copies < 8
    assert skewed_profile.mean_copies == pytest.approx(1000, rel=0.2)


def test_joins_with_an_empty_side(spark):
    points = make_points(spark, [(1, 1)])
    boxes = make_boxes(spark, [(0, 0, 2, 2)])
    assert (
        collect_sorted_tuples(spatial_join(points, boxes.limit(0)))
        == collect_sorted_tuples(spatial_join(boxes.limit(0), boxes))
        == []
    )
    assert collect_sorted_tuples(
        window_totals.count_points_in_boxes(points.limit(0), boxes), "id", "n_points"
    ) == [(0, 0)]
    with pytest.raises(ValueError, match="windows must be boxes or polygons"):
        spatial_join(boxes, points)


def test_approximate_count_error_is_limited_to_window_boundaries(spark, tables):
    def count_with_margin(margin):
        join_condition = " AND ".join(
            f"{axis} BETWEEN min_{axis} - {margin} AND max_{axis} + {margin}"
            for axis in "xy"
        )
        from_clause = f"{inputs_sql.POSTAL_WINDOWS} LEFT JOIN {inputs_sql.LANDMARKS} ON {join_condition}"
        return dict(
            sql_rows(
                tables,
                f"SELECT window_id, count(point_id) FROM {from_clause} GROUP BY window_id",
            )
        )

    min_counts = count_with_margin(-NEAR_RADIUS)
    max_counts = count_with_margin(NEAR_RADIUS)
    estimates = collect_sorted_tuples(joins.approx_window_counts(spark, str(tables)))
    assert [window_id for window_id, _ in estimates] == sorted(max_counts)
    assert all(
        min_counts[window_id] <= estimate <= max_counts[window_id]
        for window_id, estimate in estimates
    )
