"""Tests for grid partitioning, sampling, Hilbert ordering and grid-partitioned joins."""

import math
from collections import Counter
from itertools import accumulate, pairwise

import pytest

from gridwright.functions.hilbert import MAX_INDEX, with_hilbert_value
from gridwright.geometry import BOUNDS, Box
from gridwright.operators import tagging
from gridwright.operators.grids import GRID_SCHEMA, GRID_TYPES, GridBuilder
from gridwright.operators.joins import spatial_join
from gridwright.operators.sampling import TooFewShapesError, sample_exact, sample_size
from gridwright.operators.tagging import OVERFLOW, Grid
from gridwright.plans.shaping import create_local_table
from gridwright.queries import grids, inputs_sql, joins, joins_sql
from gridwright.sources.gridded_store import GriddedStore
from gridwright.sources.spatial_store import SpatialStore
from tests.exact_geometry import bounds_meet, bounds_of
from tests.helpers import (
    make_boxes,
    plan_of,
    make_points,
    sql_rows,
    collect_sorted_tuples,
)
from tests.random_shapes import mixed_size_boxes, skewed_points


def hilbert_index(x, y, side=MAX_INDEX + 1):
    """Compute the Hilbert index recursively over four quadrants, reflecting the first and last."""
    half = side // 2
    if half == 0:
        return 0
    if y >= half:
        return (1 + x // half) * half**2 + hilbert_index(x % half, y - half, half)
    return (
        hilbert_index(y, x, half)
        if x < half
        else 3 * half**2 + hilbert_index(half - 1 - y, side - 1 - x, half)
    )


def hilbert_indices(positions):
    if not positions:
        return []
    min_x, min_y, max_x, max_y = bounds_of([positions])

    def quantize(value, low, high):
        return math.floor((value - low) * MAX_INDEX / (high - low))

    return [
        hilbert_index(quantize(x, min_x, max_x), quantize(y, min_y, max_y))
        for x, y in positions
    ]


def landmarks(tables, columns="x, y"):
    return sql_rows(
        tables, f"SELECT {columns} FROM {inputs_sql.LANDMARKS} ORDER BY point_id"
    )


def test_known_hilbert_values(spark):
    corners = make_points(spark, [(0, 0), (0, 1), (1, 0), (MAX_INDEX, 0)])
    indexed_points = with_hilbert_value(corners, Box(0, 0, MAX_INDEX, MAX_INDEX))
    assert [h for _, h in collect_sorted_tuples(indexed_points, "id", "h")] == [
        0,
        1,
        3,
        4**15 - 1,
    ]
    assert (
        collect_sorted_tuples(with_hilbert_value(corners, Box(1, 1, 1, 1)), "h")
        == [(0,)] * 4
    )


def test_landmark_hilbert_values_match_reference(spark, tables):
    rows = zip(
        landmarks(tables, "point_id, x, y, user_data"),
        hilbert_indices(landmarks(tables)),
    )
    assert collect_sorted_tuples(grids.hilbert_store(spark, str(tables))) == [
        (*row, h) for row, h in rows
    ]


def test_store_files_are_balanced_sorted_and_replaced_on_rerun(spark, tmp_path):
    SpatialStore.write(
        make_points(spark, skewed_points(1, 50)), "id", str(tmp_path), min_files=9
    )
    SpatialStore.write(
        make_points(spark, skewed_points(2, 3000)[:3000]),
        "id",
        str(tmp_path),
        min_files=6,
    )
    store = SpatialStore.open(spark, str(tmp_path))
    files = store.files.orderBy("file_name").collect()
    assert len(files) == len(store.shapes.inputFiles()) == 6
    assert all(350 <= file.n_rows <= 650 for file in files)
    assert all(previous.h_max <= current.h_min for previous, current in pairwise(files))
    for file in files:
        rows = spark.read.parquet(f"{store.path}/shapes/{file.file_name}").collect()
        assert [row.h for row in rows] == sorted(row.h for row in rows)
        assert (len(rows), *bounds_of([[(row.x, row.y) for row in rows]])) == (
            file.n_rows,
            *file[-4:],
        )


def test_hilbert_cells_are_exact_and_balanced(spark, tables):
    positions = landmarks(tables)
    cells = collect_sorted_tuples(grids.grid_hilbert(spark, str(tables)))
    hilbert_values = hilbert_indices(positions)
    n = len(positions)
    for _, h_min, h_max, n_points, *box in cells:
        members = [
            point for point, h in zip(positions, hilbert_values) if h_min <= h <= h_max
        ]
        assert (n_points, *box) == (len(members), *bounds_of([members]))
    running_totals = list(accumulate(cell[3] for cell in cells))
    assert sum(cell[3] for cell in cells) == n
    for (grid_id, _, h_max, *_), total in zip(cells, running_totals):
        target = n * (grid_id + 1) / 20
        assert total >= target - 0.01 * n - 1
        assert total - hilbert_values.count(h_max) <= target + 0.01 * n + 1


def test_quadtree(spark, tables):
    positions = landmarks(tables)

    def build_leaves(path, box, members):
        if len(members) <= math.ceil(len(positions) / 80) or len(path) > 16:
            return [(path, len(path) - 1, *box, len(members))]
        xs = (box[0], (box[0] + box[2]) / 2, box[2])
        ys = (box[1], (box[1] + box[3]) / 2, box[3])
        leaves = []
        for quadrant, (i, j) in enumerate([(0, 0), (1, 0), (0, 1), (1, 1)]):
            quadrant_points = [
                (x, y) for x, y in members if (x >= xs[1], y >= ys[1]) == (i, j)
            ]
            leaves += build_leaves(
                f"{path}{quadrant}",
                (xs[i], ys[j], xs[i + 1], ys[j + 1]),
                quadrant_points,
            )
        return leaves

    expected = build_leaves("r", bounds_of([positions]), positions) if positions else []
    assert collect_sorted_tuples(grids.grid_quadtree(spark, str(tables))) == expected


def test_sample_sizes(caplog):
    assert [sample_size(count, 2) for count in (400, 1010, 100_000)] == [4, 10, 1000]
    assert sample_size(1010, 2, multiple_of=4) == 8
    assert [sample_size(count, 20) for count in (1999, 2000)] == [0, 20]
    assert sample_size(39_999, 20, multiple_of=400) == 0
    assert "one cell must serve" in caplog.text
    with pytest.raises(ValueError, match="cannot divide"):
        sample_size(20, 20)


def test_sample_is_uniform_and_independent_of_partitioning(spark):
    sample = collect_sorted_tuples(
        sample_exact(spark.range(50_000), "id", 50_000, 2000), "id"
    )
    assert sample == collect_sorted_tuples(
        sample_exact(spark.range(50_000).repartition(3), "id", 50_000, 2000), "id"
    )
    assert len(set(sample)) == 2000
    for bucket_counts in (
        Counter(n // 5000 for (n,) in sample),
        Counter(n % 10 for (n,) in sample),
    ):
        assert all(
            abs(size - 200) <= 5 * math.sqrt(200) for size in bucket_counts.values()
        )


def test_landmark_samples(spark, tables):
    population = set(landmarks(tables, "point_id, x, y"))
    sample = collect_sorted_tuples(grids.grid_sample(spark, str(tables)))
    sizes = Counter({p: len(population) // 100 // p**2 * p**2 for p in (2, 4, 20)})
    assert (
        Counter(row[0] for row in set(sample))
        == sizes
        == Counter(row[0] for row in sample)
    )
    assert all(row[1:] in population for row in sample)


def test_tagging_on_grid_with_overlaps_and_gaps(spark, any_size):
    cells = [
        (-10, -10, 0, 0),
        (0, -10, 10, 0),
        (-2, -2, 4, 4),
        (5, 5, 5, 5),
        (8, 8, 12, 30),
    ]
    grid = Grid(make_boxes(spark, cells, "grid_id"))
    boxes = make_boxes(spark, mixed_size_boxes(3, 200))
    expected = []
    for box_id, *box in collect_sorted_tuples(boxes, "id", *BOUNDS):
        is_contained = any(
            bounds_meet(cell, box[:2] * 2) and bounds_meet(cell, box[2:] * 2)
            for cell in cells
        )
        expected += [] if is_contained else [(box_id, OVERFLOW)]
        expected += [
            (box_id, grid_id)
            for grid_id, cell in enumerate(cells)
            if bounds_meet(cell, box)
        ]
    assert collect_sorted_tuples(grid.tag(boxes), "id", "grid_id") == expected


@pytest.mark.parametrize("grid_type", GRID_TYPES)
def test_sampled_grid_join_matches_spatial_join(spark, grid_type):
    objects = make_boxes(spark, mixed_size_boxes(4, 3300)[1:])
    windows = make_boxes(spark, mixed_size_boxes(5, 30))
    grid = Grid(GridBuilder(objects, "id", 4).build(grid_type))
    assert grid.n_cells > 1
    expected = collect_sorted_tuples(
        spatial_join(objects, windows, "meets"), "w_id", "id"
    )
    assert (
        collect_sorted_tuples(grid.join(objects, windows, "meets"), "w_id", "id")
        == expected
    )


def test_builder_uses_one_cell_for_small_layer_and_rejects_unknown_grid_type(spark):
    builder = GridBuilder(make_points(spark, [(1, 2), (3, 0), (2, 2)]), "id", 2)
    assert collect_sorted_tuples(builder.build("voronoi")) == [(0, 1, 0, 3, 2)]
    with pytest.raises(ValueError, match="unknown grid type"):
        builder.build("honeycomb")


def test_builder_creates_requested_grid_and_rejects_too_many_partitions(spark, caplog):
    points = spark.range(2500).selectExpr("id", "sin(id) AS x", "cos(3 * id) AS y")
    assert [
        GridBuilder(points, "id", 20).build(grid_type).count()
        for grid_type in GRID_TYPES
    ] == [16, 20, 20, 20]
    assert GridBuilder(points, "id", 2000).build("equalgrid").count() == 44 * 44
    with pytest.raises(TooFewShapesError):
        GridBuilder(points, "id", 2500).build("equalgrid")
    assert GridBuilder(points, "id", 2500).build_or_one_cell("rtree").count() == 1
    assert "cannot divide 2500 shapes" in caplog.text


def test_gridded_store_join_prunes_partitions(spark, tmp_path):
    lattice = spark.range(10_000).selectExpr(
        "id", "double(id % 100) AS x", "double(id div 100) AS y"
    )
    with pytest.raises(TooFewShapesError):
        GriddedStore.write(lattice.limit(9), "id", "rtree", 9, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        GriddedStore.open(spark, str(tmp_path))
    assert not list(tmp_path.iterdir())
    GriddedStore.write(lattice, "id", "rtree", 9, str(tmp_path))
    store = GriddedStore.open(spark, str(tmp_path))
    assert (
        collect_sorted_tuples(store.grid, "grid_type", "sample_size")
        == [("rtree", 100)] * 9
    )
    assert store.shapes.count() == 10_000
    windows = make_boxes(spark, [(-1, -1, 12, 12), (200, 200, 300, 300)], "window")
    assert collect_sorted_tuples(
        store.join(windows), "window", "id"
    ) == collect_sorted_tuples(spatial_join(lattice, windows), "window", "id")
    assert {path.split("/")[-2] for path in store.near(windows).inputFiles()} == {
        "grid_id=0",
        "grid_id=-1",
    }


def test_grid_comparison_with_multi_cell_grids(spark, data_root):
    rows = {
        row.grid_type: row
        for row in joins.join_grid_comparison(spark, str(data_root / "sf0.1")).collect()
    }
    counts = [
        n_points
        for _, n_points, _ in sql_rows(data_root / "sf0.1", joins_sql.POINTS_PER_WINDOW)
    ]
    assert {row[1:4] for row in rows.values()} == {
        (len(counts), counts.count(0), sum(counts))
    }
    assert (rows.pop("none").n_cells, rows.pop("equalgrid").n_cells) == (1, 16)
    assert len(rows) == 3 and all(15 <= row.n_cells <= 25 for row in rows.values())


def test_grid_comparison(spark, tables):
    counts = [
        n_points for _, n_points, _ in sql_rows(tables, joins_sql.POINTS_PER_WINDOW)
    ]
    expected_metrics = (
        len(counts),
        counts.count(0),
        sum(counts),
        1,
        len(landmarks(tables)),
    )
    expected = [
        (grid_type, *expected_metrics) for grid_type in sorted(["none", *GRID_TYPES])
    ]
    assert (
        collect_sorted_tuples(joins.join_grid_comparison(spark, str(tables)))
        == expected
    )


def overlapping_cells(spark):
    return Grid(
        create_local_table(
            spark, [(7, 4, 0, 12, 8), (2, 0, 0, 8, 8), (9, 14, 0, 16, 8)], GRID_SCHEMA
        )
    )


def test_small_grid_assigns_same_cells_without_join(spark, monkeypatch):
    grid = overlapping_cells(spark)
    positions = [(x, y) for x in range(-1, 18) for y in (0, 5, 8, 9)]
    layers = make_points(spark, positions), make_boxes(
        spark, [(x, y, x + 2, y + 3) for x, y in positions]
    )
    assigned_dfs = [grid.with_home_cell(layer) for layer in layers]
    assert not any(
        "Join" in plan or "lambda" in plan for plan in map(plan_of, assigned_dfs)
    )
    monkeypatch.setattr(tagging, "FEW_CELLS", 0)
    assert [collect_sorted_tuples(grid.with_home_cell(layer)) for layer in layers] == [
        collect_sorted_tuples(df) for df in assigned_dfs
    ]


def test_windows_are_replicated_only_to_cells_with_possible_matches(spark, monkeypatch):
    grid = overlapping_cells(spark)
    positions = [(x, y) for x in range(-1, 18) for y in (1, 8, 9)]
    windows = make_boxes(
        spark, [(5, 1, 8, 8), (7, 1, 12, 2), (11, 1, 15, 2), (0, 9, 1, 9)], "window"
    )
    points = make_points(spark, positions)
    boxes = make_boxes(spark, [(x, y, x + 2, y + 1) for x, y in positions])
    for objects, predicate in (
        (points, "meets"),
        (boxes, "contains"),
        (boxes, "meets"),
    ):
        expected = collect_sorted_tuples(
            spatial_join(objects, windows, predicate), "window", "id"
        )
        assert (
            collect_sorted_tuples(
                grid.join(objects, windows, predicate), "window", "id"
            )
            == expected
        )
    monkeypatch.setattr(
        tagging,
        "spatial_join",
        lambda objects, replicated_windows, predicate, on: replicated_windows,
    )
    expected_assignments = [
        (0, 2),
        (1, 2),
        (1, 7),
        (2, OVERFLOW),
        (2, 7),
        (2, 9),
        (3, OVERFLOW),
    ]
    assert (
        collect_sorted_tuples(grid.join(points, windows), "window", "grid_id")
        == expected_assignments
    )
