"""Tests for named queries on small synthetic datasets with hand-computed expected results."""

from datetime import datetime
from math import sqrt

import pytest
from pyspark.sql.types import StructType

from gridwright.plans.shaping import create_local_table
from gridwright.queries import grids, hotspots, layers, trips
from gridwright.sources.catalog import SCHEMAS
from tests.helpers import assert_same_rows, rectangle

# Three adjacent zones and a sample longitude inside each.
ZONES = [
    {"zone_id": n, "rings": [rectangle(-74.25 + n / 8, 40.5, -74.125 + n / 8, 41)]}
    for n in range(3)
]
WEST, MIDDLE, EAST = -74.205, -74.055, -73.905


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables):
        for name, rows in tables.items():
            values = [
                tuple(map(row.get, StructType.fromDDL(SCHEMAS[name]).names))
                for row in rows
            ]
            create_local_table(spark, values, SCHEMAS[name]).coalesce(1).write.parquet(
                str(tmp_path / f"{name}.parquet")
            )
        return query(spark, str(tmp_path)).collect()

    return run_query


def make_trip(day=1, pickup_lon=MIDDLE, dropoff_lon=None):
    return {
        "pickup_ts": datetime(2015, 1, day),
        "pickup_lon": pickup_lon,
        "dropoff_lon": dropoff_lon,
    } | dict.fromkeys(["pickup_lat", "dropoff_lat"], 40.7055)


def box(box_id, *corners):
    return {"box_id": box_id, **dict(zip(["x1", "y1", "x2", "y2"], corners))}


def test_integer_hotspot_scores(run):
    # 14 days with one trip and one day with 16: M = 30 div 15 = 2, S = sqrt(270 div 15 - 4). The cube spans 2 by 2
    # cells, so a neighbourhood has 12 cells (8 on the first day): R is 36 div 14 = 2 (or 56 div 14 = 4).
    actual = run(
        hotspots.hotspot_scores_integer,
        taxi_trips=[make_trip(day) for day in range(1, 15)] + [make_trip(20)] * 16,
    )
    neighbourhood_sums = {**dict.fromkeys(range(2, 14), 3), 14: 2, 20: 16}
    expected = [
        (0, 0, day, (total - 24) / sqrt(14 * 2))
        for day, total in neighbourhood_sums.items()
    ]
    assert_same_rows(actual, [(0, 0, 1, (2 - 16) / sqrt(14 * 4)), *expected])


def test_hotspot_persistence(run):
    # One trip on each of three days. Each makes its 3 by 3 neighbourhood hot from the day before to the day after.
    actual = run(
        hotspots.hotspot_persistence,
        taxi_trips=[make_trip(5), make_trip(6), make_trip(20)],
    )
    n = 56 * 41 * 31
    max_score = (2 - 27 * 3 / n) / (
        sqrt(3 / n - 9 / n**2) * sqrt(27 * (n - 27) / (n - 1))
    )
    assert_same_rows(
        actual,
        [
            (cx, cy, 7, 4, 21, 4, max_score)
            for cx in (-7407, -7406, -7405)
            for cy in (4069, 4070, 4071)
        ],
    )


def test_cell_trends(run):
    # 28 empty days and then 1, 2 and 3 trips: s = 28 + 29 + 30. One trip on the first day: s = -30.
    rising_trips = [
        make_trip(28 + count, WEST) for count in (1, 2, 3) for _ in range(count)
    ]
    assert_same_rows(
        run(hotspots.cell_trends, taxi_trips=[*rising_trips, make_trip(1, EAST)]),
        [
            (-7421, 4070, 87, 86 / sqrt((62310 - 28 * 27 * 61) / 18), "rising"),
            (-7391, 4070, -30, -29 / sqrt((62310 - 30 * 29 * 65) / 18), "none"),
        ],
    )


def test_zone_flows(run):
    endpoints = [(WEST, EAST)] * 3 + [
        (WEST, WEST),
        (EAST, MIDDLE),
        (WEST, None),
        (-74.125, EAST),
    ]
    actual = run(
        trips.zone_flows,
        taxi_trips=[make_trip(1, *pair) for pair in endpoints],
        taxi_zones=ZONES,
    )
    assert_same_rows(actual, [(0, 0, 1, 0.25), (0, 2, 3, 0.75), (2, 1, 1, 1.0)])


def test_zone_hotspot_scores(run):
    # The counts 0, 3 and 6 give M = 3 and S = sqrt(6). Including itself, each outer zone has two neighbours and the
    # middle zone has three.
    actual = run(
        trips.zone_hotspots,
        taxi_trips=[make_trip()] * 3 + [make_trip(1, EAST)] * 6,
        taxi_zones=ZONES,
    )
    assert_same_rows(
        actual, [(0, 0, 2, -3 / sqrt(6)), (1, 3, 3, None), (2, 6, 2, 3 / sqrt(6))]
    )


def test_pickup_heatmap_levels(run):
    trip_rows = [make_trip(1, lon) for lon in (-74.0005, -74.0005, -74.0095, -74.0105)]
    actual = run(trips.pickup_heatmap_levels, taxi_trips=trip_rows)
    finest_level = [
        (1000, -74001, 40705, 2, 1.0),
        (1000, -74010, 40705, 1, 0.5),
        (1000, -74011, 40705, 1, 0.5),
    ]
    assert_same_rows(
        actual,
        [
            *finest_level,
            (100, -7401, 4070, 3, 1.0),
            (100, -7402, 4070, 1, 1 / 3),
            (10, -741, 407, 4, 1.0),
        ],
    )


def test_sort_tile_recursive_cells(run):
    # The seven boxes are assigned to slices 0, 0, 1, 2, 2, 3, 4. When two share a slice, the upper box goes to tile 2.
    actual = run(
        grids.grid_str, feature_boxes=[box(n, n + 1, -n, n, 1 - n) for n in range(7)]
    )
    assert_same_rows(
        actual,
        [
            (cell, 1, n, -n, n + 1, 1 - n)
            for n, cell in enumerate([2, 0, 4, 10, 8, 12, 16])
        ],
    )


def test_voronoi_cells(run):
    # The even points are the Voronoi sites, and odd points between them are equidistant from two sites.
    actual = run(
        grids.grid_voronoi,
        landmarks=[{"point_id": 10 * n, "x": n, "y": 0} for n in range(40)],
    )
    assert_same_rows(
        actual,
        [(cell, 2 * cell, 0, 2, 2 * cell, 0, 2 * cell + 1, 0) for cell in range(20)],
    )


def test_extreme_boxes(run):
    actual = run(
        layers.extreme_boxes,
        feature_boxes=[box(1, 4, 9, 0, 2), box(2, 0, 1, 7, 3), box(3, -5, None, 9, 9)],
    )
    lowest = {"min_x": (1, 0), "min_y": (2, 1), "max_x": (1, 4), "max_y": (2, 3)}
    highest = {"min_x": (1, 0), "min_y": (1, 2), "max_x": (2, 7), "max_y": (1, 9)}
    extremes = {"lowest": lowest, "highest": highest}
    assert_same_rows(
        actual,
        [
            (side, name, *sides[side])
            for name, sides in extremes.items()
            for side in sides
        ],
    )
