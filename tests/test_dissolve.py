"""Test polygon unions against an exact brute-force reference implementation."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from gridwright.operators import dissolve as unions
from gridwright.operators import outlines
from gridwright.operators.dissolve import connected_pieces, covered_area, dissolve
from gridwright.plans.shaping import create_local_table
from gridwright.queries import inputs_sql, layers
from gridwright.sources.catalog import SCHEMAS
from tests import exact_geometry as exact
from tests.helpers import (
    assert_same_rows,
    plan_of,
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


def ring_length(rings):
    return sum(math.dist(a, b) for ring in rings for a, b in pairwise(ring))


def assert_valid_rings(rings, shapes, area):
    assert all(len(ring) >= 4 and ring[0] == ring[-1] for ring in rings)
    assert exact.symmetric_difference_area(rings, shapes) <= 1e-8 * area


def group_touching_shapes(shapes):
    """Group shape IDs into connected components of intersecting shapes."""
    bounds = {shape_id: exact.bounds_of(rings) for shape_id, rings in shapes.items()}
    candidate_pairs = [
        (a, b)
        for a, b in combinations(shapes, 2)
        if exact.bounds_meet(bounds[a], bounds[b])
    ]
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if shapes[a] == shapes[b] or exact.meets(shapes[a], shapes[b])
    ]
    components = defaultdict(list)
    for shape_id, component_id in exact.components(shapes, edges).items():
        components[component_id].append(shape_id)
    return components


@pytest.mark.parametrize("origin", [0, -1000])
def test_dissolve_degenerate_polygons_by_group(spark, origin):
    rng = random.Random(origin)
    shapes = [lattice_polygon(rng, origin, origin) for _ in range(240)]
    layer = make_polygons(spark, shapes).withColumn("group", expr("id div 3"))
    merged = dissolve(layer, "id", ["group"]).collect()
    assert len(merged) == 80
    for row in merged:
        members = shapes[3 * row.group : 3 * row.group + 3]
        assert row.n_polygons == 3
        assert row.area == pytest.approx(exact.union_area(members), abs=1e-10)
        assert row.outline_length == pytest.approx(
            exact.outline_length(members), abs=1e-10
        )
        assert ring_length(row.rings) == pytest.approx(row.outline_length, abs=1e-10)
        assert_valid_rings(row.rings, members, row.area)
    areas = covered_area(layer, "id", ["group"]).filter("NOT overall").drop("overall")
    assert_same_rows(areas.collect(), [row[:3] for row in merged])


def test_union_queries_handle_parcels_sharing_slanted_edge(spark, tmp_path):
    parcel_pairs = {
        "origin": [
            ring((-0.8, 0.8), (2.0, 7.1), (0.2, 7.9), (-2.6, 1.6)),
            ring((-2.2, 2.5), (-1.0, 5.2), (-2.8, 6.0), (-4.0, 3.3)),
        ],
        "London": [
            ring(
                (0.0003, 51.3999),
                (0.0024, 51.4013),
                (0.002, 51.4019),
                (-0.0001, 51.4005),
            ),
            ring(
                (0.0002, 51.4007),
                (0.0011, 51.4013),
                (0.0007, 51.4019),
                (-0.0002, 51.4013),
            ),
        ],
    }
    records = list(
        enumerate(
            (name, [parcel]) for name, pair in parcel_pairs.items() for parcel in pair
        )
    )
    parcels = [(n, r, name, "") for n, (name, r) in records]
    counties = [(n, "", name, r) for n, (name, r) in records]
    for table, rows in (("parcels", parcels), ("counties", counties)):
        create_local_table(spark, rows, SCHEMAS[table]).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    areas = [("origin", 19.4), ("London", 2.6e-6)]
    assert_same_rows(
        collect_sorted_tuples(
            layers.dissolve_counties(spark, str(tmp_path)), "province", "area"
        ),
        areas,
    )
    coverage = layers.covered_area(spark, str(tmp_path))
    assert_same_rows(
        collect_sorted_tuples(coverage, "land_use", "area"),
        [*areas, (None, 19.4000026)],
    )
    components = layers.polygon_union(spark, str(tmp_path)).collect()
    for pair_index, (name, area) in enumerate(areas):
        pair_components = [row for row in components if row.piece_id // 2 == pair_index]
        assert sum(row.area for row in pair_components) == pytest.approx(area, rel=1e-9)
        assert_valid_rings(
            [outline for row in pair_components for outline in row.rings],
            [[parcel] for parcel in parcel_pairs[name]],
            area,
        )


def test_dissolve_slanted_edges_with_decimal_coordinates(spark):
    rng = random.Random(7)
    pairs = [
        adjacent_rotated_rectangles(rng, *params, inwards=n % 4 == 0)
        for params in ORIGINS_AND_PRECISIONS
        for n in range(100)
    ]
    layer = make_polygons(
        spark, [polygon for pair in pairs for polygon in pair]
    ).withColumn("pair", expr("id div 2"))
    merged = dissolve(layer, "id", ["pair"]).collect()
    assert len(merged) == len(pairs)
    for row in merged:
        assert row.area == pytest.approx(
            exact.union_area(pairs[row.pair]), rel=1e-10, abs=0
        )
        assert row.outline_length == pytest.approx(
            exact.outline_length(pairs[row.pair]), rel=1e-10, abs=0
        )
        assert_valid_rings(row.rings, pairs[row.pair], row.area)


@pytest.mark.parametrize("column", ["area", "rings"])
def test_unclosed_outline_raises(spark, column):
    edges = [((*a, *b), 0.0) for a, b in pairwise(rectangle(0, 0, 1, 1)[:4])]
    segments = create_local_table(
        spark,
        edges,
        "segment struct<x1:double,y1:double,x2:double,y2:double>, origin double",
    )
    with pytest.raises(PySparkException, match="an outline is open"):
        segments.groupBy("origin").agg(*outlines.outline_aggregates()).select(
            column
        ).collect()


def test_area_aggregation_does_not_collect_segments(spark):
    layer = make_polygons(spark, [[rectangle(n, 0, n + 2, 1)] for n in range(3)])
    plan = plan_of(dissolve(layer, "id").drop("rings"))
    assert "collect_list" not in plan and "link_rings" not in plan


def test_batched_union_of_dense_clusters_matches_direct_union(spark, monkeypatch):
    rng = random.Random(8)
    shapes = [lattice_polygon(rng, 8 * (n % 4), 0, size=3) for n in range(80)]
    # Only a zero-area spike connects the small square to the rest of its cluster.
    shapes += [[rectangle(64, 0, 65, 4 + n / 8)] for n in range(12)] + [
        [rectangle(70, 1, 70.1, 1.1)]
    ]
    shapes += [[ring((64, 0), (65, 1), (70, 1), (65, 1), (64, 2))]]
    monkeypatch.setattr(unions, "CROWD", len(shapes))
    expected = (
        connected_pieces(make_polygons(spark, shapes), "id").drop("rings").collect()
    )
    monkeypatch.setattr(unions, "CROWD", 2)
    monkeypatch.setattr(unions, "TEAM", 4)
    assert_same_rows(
        connected_pieces(make_polygons(spark, shapes), "id").drop("rings").collect(),
        expected,
    )
    assert (80, 14) in [row[:2] for row in expected]


def test_dense_cluster_union_avoids_quadratic_event_count(spark, monkeypatch):
    count = 1024
    event_dfs = []
    find_events = unions._events
    monkeypatch.setattr(
        unions,
        "_events",
        lambda *args: event_dfs.append(find_events(*args)) or event_dfs[-1],
    )
    overlapping_squares = [
        [rectangle(n / count, n / count, n / count + 2, n / count + 2)]
        for n in range(count)
    ]
    [row] = connected_pieces(make_polygons(spark, overlapping_squares), "id").collect()
    area = 4 + (count - 1) * (4 - (2 - 1 / count) ** 2)
    assert row[:4] == (0, count, pytest.approx(area), pytest.approx(12 - 4 / count))
    assert sum(df.count() for df in event_dfs) < 300 * count


def test_dissolve_removes_shared_edges_and_preserves_holes(spark):
    outer_squares = [
        [rectangle(x, y, x + 1, y + 1)]
        for x in range(3)
        for y in range(3)
        if (x, y) != (1, 1)
    ]
    [row] = dissolve(make_polygons(spark, outer_squares * 2), "id", []).collect()
    assert (row.n_polygons, row.area, row.outline_length, len(row.rings)) == (
        16,
        8.0,
        16.0,
        2,
    )


def test_connected_components_include_transitive_and_corner_contacts(spark, any_size):
    rng = random.Random(3)
    diagonal_squares = [[rectangle(100 + n, n, 101 + n, n + 1)] for n in range(200)]
    rng.shuffle(diagonal_squares)
    stars = [
        [star_polygon(rng, 10, 10, 12, 60), rectangle(8, 8, 13, 13)],
        [rectangle(10, 10, 11, 11)],
        [star_polygon(rng, 24, 10, 9, 40)],
    ]
    shapes = dict(
        enumerate(
            stars
            + diagonal_squares
            + [lattice_polygon(rng, 3 * n, 40) for n in range(20)]
        )
    )
    components = group_touching_shapes(shapes).items()
    expected = [
        (component_id, len(ids), exact.union_area([shapes[n] for n in ids]))
        for component_id, ids in components
    ]
    actual = connected_pieces(make_polygons(spark, shapes.values()), "id")
    assert_same_rows(
        collect_sorted_tuples(actual, "piece_id", "n_polygons", "area"), expected
    )


def test_parcel_union_and_covered_area(spark, tables):
    parcels = sql_rows(
        tables,
        f"SELECT parcel_id, rings, land_use FROM {inputs_sql.polygons('parcels')}",
    )
    shapes = {row[0]: row[1] for row in parcels}
    land_uses = {row[0]: row[2] for row in parcels}
    actual = {
        row.piece_id: row for row in layers.polygon_union(spark, str(tables)).collect()
    }
    components = group_touching_shapes(shapes)
    assert actual.keys() == components.keys()
    areas = Counter()
    for component_id, ids in components.items():
        members = {shapes[parcel_id] for parcel_id in ids}
        area = exact.union_area(members)
        assert (actual[component_id].n_parcels, actual[component_id].area) == (
            len(ids),
            pytest.approx(area, rel=1e-9, abs=1e-20),
        )
        assert_valid_rings(actual[component_id].rings, members, area)
        areas["all", None] += area
        for land_use in {land_uses[parcel_id] for parcel_id in ids}:
            areas["use", land_use] += exact.union_area(
                {
                    shapes[parcel_id]
                    for parcel_id in ids
                    if land_uses[parcel_id] == land_use
                }
            )
    counts = {
        ("all", None): len(parcels),
        **Counter(("use", land_use) for land_use in land_uses.values()),
    }
    expected = [(*key, count, float(areas[key])) for key, count in counts.items()]
    assert_same_rows(layers.covered_area(spark, str(tables)).collect(), expected)


def test_dissolve_counties_keeps_only_unshared_edges(spark, tables):
    provinces = defaultdict(list)
    for province, rings in sql_rows(
        tables, f"SELECT province, rings FROM {inputs_sql.polygons('counties')}"
    ):
        provinces[province].append(rings)

    def ring_area(ring):
        return (
            abs(sum(a[0] * b[1] - b[0] * a[1] for a, b in exact.edges_of([ring]))) / 2
        )

    expected = []
    for province, shapes in provinces.items():
        edge_counts = Counter(
            tuple(sorted(edge))
            for rings in shapes
            for ring in rings
            for edge in pairwise(ring)
        )
        length = sum(
            math.dist(*edge) for edge, count in edge_counts.items() if count == 1
        )
        area = sum(
            ring_area(exterior) - sum(map(ring_area, holes))
            for exterior, *holes in shapes
        )
        expected.append((province, len(shapes), float(area), length, length))
    actual = layers.dissolve_counties(spark, str(tables)).collect()
    assert_same_rows([(*row[:4], ring_length(row.rings)) for row in actual], expected)
