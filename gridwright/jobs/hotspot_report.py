"""Build a report of the top pick-up hotspots from raw trip files."""

import logging
import math
import time

from pyspark.sql import DataFrame, SparkSession

from gridwright.geometry import Box
from gridwright.hotspots.cube import Cube, fit_cube
from gridwright.hotspots.scores import Population, top_k_hotspots
from gridwright.plans.shaping import create_local_table
from gridwright.sources.files import write_report, write_table
from gridwright.sources.lines import read_lines
from gridwright.sources.trip_files import first_line, parse_pickups, get_malformed_lines
from gridwright.taxi import CELLS_PER_DEGREE, REPORTED_HOT_SPOTS, STUDY_AREA, pickups

log = logging.getLogger(__name__)

REPORT_FILE = "hotspots.csv"
REPORT_SCHEMA = "place int, lat100 int, lon100 int, day0 int, z double"


def report_hot_spots(
    spark: SparkSession,
    path: str,
    output_dir: str,
    numbered: bool = False,
    whole_numbers: bool = False,
) -> DataFrame:
    """Write ``output/hotspots.csv`` as ``lat100,lon100,day0,z``, best first, and return its rows with their place.

    Cells are a hundredth of a degree wide and a day long, and are scored against the non-empty ones.
    ``lat100`` and ``lon100`` are in hundredths of a degree and ``day0`` counts from 0. Lines that are
    neither a trip nor a header go to ``output/quarantine``.
    """
    start_time = time.monotonic()
    lines = read_lines(spark, path, numbered, parse_pickups, parse_once=True)
    write_table(get_malformed_lines(lines, first_line(lines)), output_dir, "quarantine")
    cube, extent = fit_cube(pickups(lines), CELLS_PER_DEGREE)
    bounds = extent or STUDY_AREA
    hotspots = top_k_hotspots(
        cube,
        REPORTED_HOT_SPOTS,
        Population.of(cube, with_empty_cells=False),
        whole_numbers,
    ).selectExpr(
        "place",
        f"cy + ({math.floor(bounds.min_y * CELLS_PER_DEGREE)})",
        f"cx + ({math.floor(bounds.min_x * CELLS_PER_DEGREE)})",
        "step - 1",
        "z",
    )
    rows = sorted(hotspots.collect())
    write_report(
        spark,
        f"{output_dir}/{REPORT_FILE}",
        "".join(f"{lat},{lon},{day},{z}\n" for _, lat, lon, day, z in rows),
    )
    log.info("found %d hot spots in %.1f s", len(rows), time.monotonic() - start_time)
    return create_local_table(spark, rows, REPORT_SCHEMA)


def save_cube(cube: Cube, extent: Box | None, output_dir: str) -> DataFrame:
    """Write the cells to ``output_dir/cells``, and the event extent and scoring aggregates to ``output_dir/summary``."""
    schema = """min_x double, min_y double, max_x double, max_y double,
        n_cells bigint, total decimal(38,0), total_squares decimal(38,0)"""
    summary = (*(extent or [None] * 4), cube.n_filled, cube.total, cube.total_squares)
    write_table(
        create_local_table(cube.cells.sparkSession, [summary], schema),
        output_dir,
        "summary",
    )
    return write_table(cube.cells, output_dir, "cells")
