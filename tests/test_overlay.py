"""Test the overlay of two polygon layers against an exact brute-force reference."""

import random
from itertools import product

import pytest
from pyspark.sql.functions import spark_partition_id

from gridwright.operators import outlines
from gridwright.operators.overlay import overlay
from gridwright.plans.limits import BROADCAST_BYTES, TASK_ROWS
from gridwright.queries import inputs_sql, joins
from tests import exact_geometry as exact
from tests.helpers import (
    assert_same_rows,
    make_polygons,
    rectangle,
    session_settings,
    sql_rows,
    collect_sorted_tuples,
)
from tests.random_shapes import (
    lattice_polygon,
    adjacent_rotated_rectangles,
    star_polygon,
)


def assert_overlay_matches(actual, shapes, zones):
    expected = []
    for (zone_id, zone), (shape_id, shape) in product(zones.items(), shapes.items()):
        if exact.bounds_meet(exact.bounds_of(zone), exact.bounds_of(shape)):
            area = exact.intersection_area(zone, shape)
            shape_area = exact.union_area([shape])
            expected += (
                [(zone_id, shape_id, area, area / shape_area)]
                if area > 1e-6 * shape_area
                else []
            )
    assert_same_rows([row[:2] for row in actual], [row[:2] for row in expected])
    for row, (_, _, area, share) in zip(sorted(actual), sorted(expected)):
        assert (row.area, row.share) == pytest.approx((area, share), rel=1e-7, abs=0)
        intersection_areas = [
            exact.intersection_area(polygon, row.rings)
            for polygon in (row.rings, zones[row[0]], shapes[row[1]])
        ]
        assert intersection_areas == pytest.approx([area] * 3, rel=1e-7, abs=0)


def test_overlay_handles_degenerate_and_rotated_polygons(spark, any_size):
    rng = random.Random(1)
    rectangle_pairs = [
        adjacent_rotated_rectangles(rng, 30 * n, 50, 1, inwards=n % 3 > 0)
        for n in range(15)
    ]
    zones = [
        *(lattice_polygon(rng, 2 * n, 0, 6) for n in range(8)),
        [star_polygon(rng, 9, 3, 9, 30)],
    ]
    shapes = [lattice_polygon(rng, n, n % 3, 3) for n in range(20)]
    zones, shapes = zones + [pair[0] for pair in rectangle_pairs], shapes + zones[
        :2
    ] + [pair[1] for pair in rectangle_pairs]
    result = overlay(
        make_polygons(spark, shapes), make_polygons(spark, zones, "zone"), "id", "zone"
    )
    assert_overlay_matches(
        result.filter("share > 1e-6").collect(),
        dict(enumerate(shapes)),
        dict(enumerate(zones)),
    )


def test_partition_size_stays_bounded_with_many_clipped_polygons(spark, monkeypatch):
    n_pairs = 2000
    task_row_limit = 400
    original_sweep = outlines.sweep
    sweep_results = []
    monkeypatch.setattr(
        outlines,
        "sweep",
        lambda *args: sweep_results.append(original_sweep(*args)) or sweep_results[-1],
    )
    shapes = make_polygons(
        spark, [[rectangle(4 * n, 0, 4 * n + 2, 2)] for n in range(n_pairs)]
    )
    zones = make_polygons(
        spark, [[rectangle(4 * n + 1, 1, 4 * n + 3, 3)] for n in range(n_pairs)], "zone"
    )
    with session_settings(
        spark, {BROADCAST_BYTES: "3000", TASK_ROWS: str(task_row_limit)}
    ):
        result = collect_sorted_tuples(
            overlay(shapes, zones, "id", "zone"), "zone", "id", "area", "share"
        )
        [segments] = [df for df in sweep_results if "_zone" in df.columns]
        partition_sizes = [
            count
            for _, count in segments.groupBy(spark_partition_id()).count().collect()
        ]
    assert result == [(n, n, 1.0, 0.25) for n in range(n_pairs)]
    assert max(partition_sizes) <= 2 * task_row_limit


def test_parcel_district_overlay_matches_brute_force(spark, data_root):
    tables = data_root / "sf0.001"
    parcels, districts = (
        dict(
            sql_rows(
                tables,
                f"SELECT {name}_id, rings FROM {inputs_sql.polygons(f'{name}s')}",
            )
        )
        for name in ("parcel", "district")
    )
    assert_overlay_matches(
        joins.polygon_overlay(spark, str(tables)).collect(), parcels, districts
    )
