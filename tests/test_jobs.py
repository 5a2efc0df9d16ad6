"""Tests for the on-disk output of jobs that write tables."""

from datetime import datetime

from gridwright.geometry import RINGS_TYPE, Box
from gridwright.hotspots.cube import fit_cube
from gridwright.jobs.hotspot_report import save_cube
from gridwright.jobs.layer_tables import tagging_job, validation_job
from gridwright.operators.grids import equal_grid
from gridwright.plans.shaping import create_local_table
from gridwright.sources.files import latest_version_path, read_latest
from tests.helpers import make_points, rectangle, collect_sorted_tuples


def test_save_cube_writes_cells_and_summary(spark, tmp_path):
    # Points on a cell boundary are assigned to the lower cell; timestamps are bucketed by day of month only.
    events = [
        (datetime(2015, 1, 5), 1.0, 2.0),
        (datetime(2014, 7, 5), 1.25, 2.0),
        (datetime(2015, 1, 5), 1.5, 2.75),
    ]
    save_cube(
        *fit_cube(
            create_local_table(spark, events, "time timestamp_ntz, x double, y double"),
            4,
        ),
        str(tmp_path),
    )
    assert collect_sorted_tuples(read_latest(spark, str(tmp_path), "cells")) == [
        (0, 0, 5, 2),
        (1, 2, 5, 1),
    ]
    assert collect_sorted_tuples(read_latest(spark, str(tmp_path), "summary")) == [
        (1, 2, 1.5, 2.75, 2, 3, 5)
    ]


def test_validation_writes_valid_and_invalid_polygons_to_separate_partitions(
    spark, tmp_path
):
    square = rectangle(0, 0, 1, 1)
    validation_job(
        create_local_table(
            spark, [(1, [square]), (2, [square[:4]])], f"id int, rings {RINGS_TYPE}"
        ),
        str(tmp_path),
    )
    table_path = latest_version_path(spark, f"{tmp_path}/polygons")
    assert collect_sorted_tuples(
        spark.read.parquet(f"{table_path}/verdict=clean"), "id", "rings"
    ) == [(1, (tuple(square),))]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{table_path}/verdict=quarantine"), "id", "status"
    ) == [(2, "open_ring")]


def test_tagging_writes_one_partition_per_cell(spark, tmp_path):
    tagging_job(
        make_points(spark, [(1, 1), (2, 1), (9, 9)]),
        equal_grid(spark, Box(0, 0, 4, 4), 4),
        str(tmp_path),
    )
    partition_dirs = (tmp_path / "tagged").glob("*/grid_id=*")
    ids_by_partition = {
        path.name: [
            n for (n,) in collect_sorted_tuples(spark.read.parquet(str(path)), "id")
        ]
        for path in partition_dirs
    }
    assert ids_by_partition == {
        "grid_id=-1": [0, 1, 2],
        "grid_id=0": [0, 1],
        "grid_id=3": [1],
    }
