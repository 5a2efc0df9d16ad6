"""Test polygon predicates and joins against an exact brute-force reference."""

import random
from fractions import Fraction
from itertools import product

import pytest

from gridwright.functions.edges import orientation
from gridwright.geometry import Box, Point
from gridwright.operators.joins import index_polygons, locate_points, spatial_join
from gridwright.operators.nearest import nearest
from gridwright.operators.ranges import in_window
from gridwright.operators.zones import Geofences, ZoneMap
from gridwright.plans.shaping import create_local_table
from gridwright.queries import inputs_sql, joins
from tests import exact_geometry as exact
from tests.helpers import (
    assert_same_rows,
    make_boxes,
    make_points,
    make_polygons,
    rectangle,
    ring,
    sql_rows,
    collect_sorted_tuples,
)
from tests.random_shapes import (
    ORIGINS_AND_PRECISIONS,
    lattice_polygon,
    adjacent_rotated_rectangles,
    star_polygon,
)

SQUARE = rectangle(0, 0, 8, 8)
HOLE = rectangle(3, 3, 5, 5)
U_SHAPED_POLYGON = [
    ring((0, 0), (8, 0), (8, 8), (6, 8), (6, 2), (2, 2), (2, 8), (0, 8))
]


def mixed_polygons(seed):
    rng = random.Random(seed)
    stars = [
        [star_polygon(rng, 10, 10, 14, 90), star_polygon(rng, 10, 10, 4, 40)],
        [star_polygon(rng, 4, 4, 9, 50)],
    ]
    multipolygons = [[star_polygon(rng, 3, -6, 3, 20), star_polygon(rng, 3, 20, 3, 20)]]
    small_polygons = [
        lattice_polygon(rng, rng.randint(0, 14), rng.randint(0, 14)) for _ in range(40)
    ]
    return stars + multipolygons + small_polygons


def test_containment_edge_cases(spark):
    cases = [
        ([SQUARE], [SQUARE], True),
        ([SQUARE], [SQUARE[::-1]], True),
        ([SQUARE], [rectangle(0, 2, 3, 4)], True),
        ([SQUARE, HOLE], [HOLE], False),
        ([SQUARE, HOLE], [rectangle(1, 1, 7, 7)], False),
        ([SQUARE, HOLE], [rectangle(1, 1, 7, 7), HOLE], True),
        ([SQUARE, HOLE], [rectangle(1, 1, 7, 7), rectangle(2, 2, 6, 6)], True),
        (U_SHAPED_POLYGON, [rectangle(1, 4, 7, 5)], False),
        (U_SHAPED_POLYGON, [rectangle(2, 2, 6, 8)], False),
        (U_SHAPED_POLYGON, [rectangle(0, 0, 8, 2)], True),
        ([rectangle(0, 0, 4, 8), rectangle(4, 0, 8, 8)], [HOLE], True),
    ]
    outer, inner = (
        make_polygons(spark, [case[side] for case in cases], "case") for side in (0, 1)
    )
    assert collect_sorted_tuples(spatial_join(inner, outer, on=["case"]), "case") == [
        (n,) for n, case in enumerate(cases) if case[2]
    ]


@pytest.mark.parametrize(
    ("predicate", "brute_force"), [("contains", exact.covers), ("meets", exact.meets)]
)
def test_predicates_handle_degenerate_polygon_pairs(spark, predicate, brute_force):
    rng = random.Random(1)
    outer = [lattice_polygon(rng, size=3) for _ in range(1500)]
    inner = [
        rng.choice([lattice_polygon(rng, 1, 0, 2), shape[:1], shape[-1:], shape])
        for shape in outer
    ]
    result = spatial_join(
        make_polygons(spark, inner, "case"),
        make_polygons(spark, outer, "case"),
        predicate,
        on=["case"],
    )
    assert collect_sorted_tuples(result, "case") == [
        (n,) for n, pair in enumerate(zip(outer, inner)) if brute_force(*pair)
    ]


@pytest.mark.parametrize(
    ("predicate", "brute_force"), [("contains", exact.covers), ("meets", exact.meets)]
)
def test_polygon_join_matches_brute_force(spark, any_size, predicate, brute_force):
    windows = mixed_polygons(2)
    objects = mixed_polygons(3)[3:]
    result = spatial_join(
        make_polygons(spark, objects), make_polygons(spark, windows), predicate
    )
    pairs = product(enumerate(windows), enumerate(objects))
    assert collect_sorted_tuples(result, "w_id", "id") == [
        (i, j) for (i, outer), (j, inner) in pairs if brute_force(outer, inner)
    ]


def test_orientation_of_nearly_collinear_points_is_accurate_to_ten_digits(spark):
    rng, rows = random.Random(9), []
    for n in range(3000):
        x1, y1, x2, y2 = (
            rng.uniform(-1, 1) * 10 ** rng.randint(-9, 3) for _ in range(4)
        )
        t = rng.choice([0, 1, 0.5, rng.uniform(-2, 2)])
        rows.append((n, (x1, y1, x2, y2), x1 + t * (x2 - x1), y1 + t * (y2 - y1)))
    df = create_local_table(
        spark,
        rows,
        "n int, e struct<x1:double,y1:double,x2:double,y2:double>, x double, y double",
    )
    for (_, endpoints, *position), (_, actual) in zip(
        rows,
        collect_sorted_tuples(df.selectExpr("n", orientation("e", "x", "y"))),
        strict=True,
    ):
        x1, y1, x2, y2, x, y = map(Fraction, (*endpoints, *position))
        assert actual == pytest.approx(
            float((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)), rel=1e-10, abs=0
        )


def test_vertices_within_rounding_error_of_rotated_edge(spark):
    rng = random.Random(10)
    pairs = [
        adjacent_rotated_rectangles(rng, *origin_and_precision, inwards=n % 3 > 0)
        for origin_and_precision in ORIGINS_AND_PRECISIONS
        for n in range(200)
    ]
    outer, inner = (
        make_polygons(spark, [pair[side] for pair in pairs], "case") for side in (0, 1)
    )
    for predicate, brute_force in (("contains", exact.covers), ("meets", exact.meets)):
        expected = [(n,) for n, pair in enumerate(pairs) if brute_force(*pair)]
        assert (
            collect_sorted_tuples(
                spatial_join(inner, outer, predicate, on=["case"]), "case"
            )
            == expected
        )
    vertices = make_points(spark, [small[0][0] for _, small in pairs], "case")
    expected_inside = [
        (n,)
        for n, (large, small) in enumerate(pairs)
        if exact.locate(exact.edges_of(large), small[0][0]) > 0
    ]
    assert (
        collect_sorted_tuples(spatial_join(vertices, outer, on=["case"]), "case")
        == expected_inside
    )


def test_joins_between_boxes_and_polygons(spark):
    shapes = mixed_polygons(4)
    box_bounds = [
        (x, y, x + size, y + size // 2)
        for x, y, size in product(range(0, 20, 5), range(0, 20, 5), (0, 1, 4))
    ]
    boxes = make_boxes(spark, box_bounds)
    polygons = make_polygons(spark, shapes)
    pairs = list(
        product(enumerate(shapes), enumerate([rectangle(*box)] for box in box_bounds))
    )
    covering_pairs = [(i, j) for (i, a), (j, b) in pairs if exact.covers(a, b)]
    assert (
        collect_sorted_tuples(spatial_join(boxes, polygons), "w_id", "id")
        == covering_pairs
    )
    intersecting_pairs = [(i, j) for (i, a), (j, b) in pairs if exact.meets(a, b)]
    assert (
        collect_sorted_tuples(spatial_join(polygons, boxes, "meets"), "id", "w_id")
        == intersecting_pairs
    )


def test_window_in_hole_or_concavity_intersects_only_bounding_box(spark):
    layer = make_polygons(spark, [[SQUARE], [SQUARE, HOLE], U_SHAPED_POLYGON])
    window = Box(3.5, 3.5, 4.5, 4.5)
    assert collect_sorted_tuples(in_window(layer, window, "meets"), "id") == [(0,)]
    assert collect_sorted_tuples(in_window(layer, window, "bounds"), "id") == [
        (0,),
        (1,),
        (2,),
    ]
    assert collect_sorted_tuples(
        in_window(layer, Box(0, 0, 8, 8), "contains"), "id"
    ) == [(0,), (1,), (2,)]


def test_point_in_polygon_classifies_interior_boundary_and_exterior(spark, any_size):
    shapes = mixed_polygons(5)
    positions = [(x / 2, y / 2) for x in range(-4, 44, 3) for y in range(-20, 48, 2)]
    edges = [exact.edges_of(rings) for rings in shapes]
    locations = [
        (i, j, exact.locate(edges[j], point))
        for i, point in enumerate(positions)
        for j in range(len(shapes))
    ]
    points = make_points(spark, positions)
    polygons = make_polygons(spark, shapes, "zone")
    located_df = locate_points(points, index_polygons(polygons), include_edges=True)
    assert collect_sorted_tuples(located_df, "id", "zone", "on_edge") == [
        (i, j, location == 0) for i, j, location in locations if location >= 0
    ]

    zones_by_point = {i: () for i in range(len(positions))}
    for i, j, location in locations:
        zones_by_point[i] += (j,) * (location > 0)
    assert collect_sorted_tuples(
        Geofences(polygons, "zone").memberships(points, "id", "zones")
    ) == list(zones_by_point.items())
    invalid_rows = [(-1, None, 1.0), (-2, float("nan"), 1.0), (-3, 1.0, float("inf"))]
    invalid_df = create_local_table(
        spark, invalid_rows, "id bigint, x double, y double"
    )
    labelled_df = ZoneMap(polygons, "zone").label(
        points.union(invalid_df), "x", "y", "lowest"
    )
    expected_labels = [
        (i, min(zones_by_point.get(i, ()), default=None))
        for i in range(-3, len(positions))
    ]
    assert collect_sorted_tuples(labelled_df, "id", "lowest") == expected_labels


@pytest.mark.parametrize("point", [Point(10, 10), Point(4, 4.5), Point(-30, 7)])
def test_polygon_distances_match_brute_force(spark, point):
    shapes = mixed_polygons(6)
    ranked = sorted(
        (round(exact.distance(rings, point), 10), n) for n, rings in enumerate(shapes)
    )[:25]
    result = nearest(make_polygons(spark, shapes), point, 25, "id").select(
        "place", "id", "dist"
    )
    assert_same_rows(
        result.collect(), [(rank, n, dist) for rank, (dist, n) in enumerate(ranked, 1)]
    )


def stored_polygons(tables, table_name, id_column):
    rows = sql_rows(
        tables,
        f"SELECT {id_column}, rings FROM {inputs_sql.polygons(table_name)} ORDER BY 1",
    )
    return [(polygon_id, rings, exact.bounds_of(rings)) for polygon_id, rings in rows]


def test_parcel_district_containment_matches_brute_force(spark, tables):
    parcels = stored_polygons(tables, "parcels", "parcel_id")
    districts = stored_polygons(tables, "districts", "district_id")
    candidates = [
        (d, p) for d, p in product(districts, parcels) if exact.bounds_meet(d[2], p[2])
    ]
    pairs = [(d, p) for d, p in candidates if exact.covers(d[1], p[1])]
    assert collect_sorted_tuples(joins.join_polygon_contains(spark, str(tables))) == [
        (d[0], p[0]) for d, p in pairs
    ]

    min_id_by_geometry = {
        rings: district_id for district_id, rings, _ in reversed(districts)
    }
    expected_counts = [
        (district_id, len({p[1] for d, p in pairs if d[0] == district_id}))
        for district_id in sorted(min_id_by_geometry.values())
    ]
    assert (
        collect_sorted_tuples(joins.district_parcel_sets(spark, str(tables)))
        == expected_counts
    )


def test_parcels_are_assigned_to_counties(spark, tables):
    counties = stored_polygons(tables, "counties", "county_id")
    expected = []
    for parcel_id, rings, bounds in stored_polygons(tables, "parcels", "parcel_id"):
        intersecting_counties = [
            county
            for county in counties
            if exact.bounds_meet(county[2], bounds) and exact.meets(county[1], rings)
        ]
        containing_county_id = min(
            (
                county[0]
                for county in intersecting_counties
                if exact.covers(county[1], rings)
            ),
            default=None,
        )
        status = (
            "contained"
            if containing_county_id is not None
            else "straddling" if intersecting_counties else "outside"
        )
        expected.append(
            (parcel_id, containing_county_id, len(intersecting_counties), status)
        )
    assert (
        collect_sorted_tuples(joins.parcel_county_assignment(spark, str(tables)))
        == expected
    )
