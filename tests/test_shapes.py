"""Edge case tests for spatial predicates and conversions on points, boxes and circles."""

import math

import pytest

from gridwright.functions import shapes
from gridwright.geometry import BOUNDS, RINGS_TYPE, Box, Circle, Point, infer_shape_kind
from gridwright.operators import layers
from gridwright.operators.ranges import in_circle, in_window, in_windows
from gridwright.plans.shaping import create_local_table
from tests.helpers import (
    make_boxes,
    make_points,
    make_polygons,
    rectangle,
    ring,
    collect_sorted_tuples,
)


def ids(df):
    return [row_id for (row_id,) in collect_sorted_tuples(df, "id")]


def test_circle_intersects_but_does_not_contain_boundary_points(spark):
    points = make_points(
        spark, [(0, 0), (3, 4), (5, 0), (4, 4), (None, 0), (math.nan, 0)]
    )
    circle = Circle(0, 0, 5)
    assert ids(
        points.filter(shapes.circle_contains_point(circle, Point.columns()))
    ) == [0]
    assert ids(
        points.filter(shapes.circle_intersects_point(circle, Point.columns()))
    ) == [0, 1, 2]
    assert collect_sorted_tuples(in_circle(points, circle), "id", "dist", "inside") == [
        (0, 0, True),
        (1, 5, False),
        (2, 5, False),
    ]


def test_circle_intersects_boxes_at_edges_and_corners(spark):
    boxes = make_boxes(
        spark,
        [
            (-9, -9, 9, 9),
            (5, -1, 6, 1),
            (3, 4, 9, 9),
            (4, 4, 9, 9),
            (1, 1, 1, 1),
            (6, 0, 7, 1),
        ],
    )
    assert ids(
        boxes.filter(shapes.circle_intersects_box(Circle(0, 0, 5), Box.columns()))
    ) == [0, 1, 2, 4]


def test_window_bounds_are_inclusive(spark):
    corners = [
        (4, 4, 0, 0),
        (1, 1, 1, 1),
        (4, 4, 5, 5),
        (-1, 1, 5, 2),
        (5, 5, 6, 6),
        (0, 0, math.inf, 1),
    ]
    boxes = make_boxes(spark, corners)
    window = Box(0, 0, 4, 4)
    assert ids(in_window(boxes, window, "contains")) == [0, 1]
    assert ids(in_window(boxes, window, "meets")) == [0, 1, 2, 3]
    matches_df = in_windows(boxes, [window, window.shifted(4, 4)])
    assert collect_sorted_tuples(matches_df, "window_no", "id") == [
        (0, 0),
        (0, 1),
        (1, 2),
        (1, 4),
    ]
    with pytest.raises(ValueError, match="unknown predicate"):
        in_window(boxes, window, "touches")


def test_circle_near_window_corner_matches_only_by_bounding_box(spark):
    circles = layers.buffer(make_points(spark, [(-0.9, -0.9), (-1, 2), (2, 2)]), 1)
    assert ids(in_window(circles, Box(0, 0, 4, 4), "bounds")) == [0, 1, 2]
    assert ids(in_window(circles, Box(0, 0, 4, 4), "meets")) == [1, 2]
    assert ids(in_window(circles, Box(0, 0, 4, 4), "contains")) == [2]


def test_point_circle_and_box_conversions_round_trip(spark):
    points = make_points(spark, [(1, 2), (-3.5, 0)])
    circles = layers.buffer(points, 0.25)
    boxes = layers.bounding_boxes(circles)
    assert [infer_shape_kind(layer) for layer in (points, circles, boxes)] == [
        "points",
        "circles",
        "boxes",
    ]
    assert collect_sorted_tuples(boxes, *BOUNDS) == [
        (-3.75, -0.25, -3.25, 0.25),
        (0.75, 1.75, 1.25, 2.25),
    ]
    assert collect_sorted_tuples(
        layers.centres(layers.circles_from_boxes(boxes)), *points.columns
    ) == collect_sorted_tuples(points)
    assert layers.measure(circles) == (2, Box(-3.75, -0.25, 1.25, 2.25))
    assert layers.measure(points.limit(0)) == (0, None)
    with pytest.raises(ValueError, match="not a layer"):
        infer_shape_kind(points.drop("y"))


def test_polygon_validation_reports_first_error(spark):
    square = rectangle(0, 0, 4, 4)
    cases = [
        (None, "missing"),
        ([], "missing"),
        ([square, None], "short_ring"),
        ([[(0, 0), (math.nan, 1), (0, 0)]], "short_ring"),
        ([[(0, 0), None, (1, 1), (2, 0)]], "bad_vertex"),
        *(
            ([ring((0, 0), (value, 1), (1, 1))], "bad_vertex")
            for value in (None, math.nan, math.inf, -math.inf)
        ),
        *(
            ([ring((0, 0), (1, value), (1, 1))], "bad_vertex")
            for value in (None, math.nan, math.inf, -math.inf)
        ),
        ([square[:-1]], "open_ring"),
        ([ring((0, 0), (2, 2), (2, 0), (0, 2))], "crossing"),
        ([square, rectangle(3, 1, 5, 2)], "crossing"),
        ([square, rectangle(0, 1, 2, 2)], "ok"),
        ([ring((0, 0), (0, 0), (4, 0), (4, 4), (2, 0), (0, 4))], "ok"),
    ]
    polygons = create_local_table(
        spark,
        [(n, rings) for n, (rings, _) in enumerate(cases)],
        f"id int, rings {RINGS_TYPE}",
    )
    assert collect_sorted_tuples(
        layers.validate_polygons(polygons), "id", "status"
    ) == [(n, case[1]) for n, case in enumerate(cases)]
    usable_ids = [n for n, case in enumerate(cases) if case[1] in ("ok", "crossing")]
    assert ids(make_polygons(spark, [rings for rings, _ in cases])) == usable_ids
