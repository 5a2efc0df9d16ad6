"""Taxi study parameters (area, period, cell size) and conversion of trips to ``time, x, y`` events."""

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from gridwright.functions.shapes import box_contains_point
from gridwright.geometry import Box, Point
from gridwright.hotspots.cube import CubeLayout

# New York City, in degrees of longitude and latitude.
STUDY_AREA = Box(min_x=-74.25, min_y=40.50, max_x=-73.70, max_y=40.90)
STUDY_START = datetime(2015, 1, 1)
STUDY_END = datetime(2015, 2, 1)
CELLS_PER_DEGREE = 100
REPORTED_HOT_SPOTS = 50


def study_layout(
    cells_per_degree: int = CELLS_PER_DEGREE,
    step: timedelta = timedelta(days=1),
    first_step: int = 1,
) -> CubeLayout:
    """Return the cube layout for the study area and period. Time steps default to days of the month."""
    n_steps = math.ceil((STUDY_END - STUDY_START) / step)
    return CubeLayout(
        STUDY_AREA,
        cells_per_degree,
        STUDY_START,
        step,
        range(first_step, first_step + n_steps),
    )


def in_study_area(endpoint: str = "pickup") -> Column:
    """Return whether a trip's pickup or dropoff lies in the study area, including its boundary."""
    return box_contains_point(
        STUDY_AREA, Point(col(f"{endpoint}_lon"), col(f"{endpoint}_lat"))
    )


def places(trips: DataFrame, endpoint: str = "pickup") -> DataFrame:
    """Return the pickup or dropoff points in the study area, including those with a null timestamp."""
    column_mapping = {
        f"{endpoint}_ts": "time",
        f"{endpoint}_lon": "x",
        f"{endpoint}_lat": "y",
    }
    return trips.filter(in_study_area(endpoint)).withColumnsRenamed(column_mapping)


def pickups(trips: DataFrame) -> DataFrame:
    """Return the pickups in the study area that have a non-null timestamp."""
    return places(trips, "pickup").filter("time IS NOT NULL")


def dropoffs(trips: DataFrame) -> DataFrame:
    """Return the dropoffs in the study area that have a non-null timestamp."""
    return places(trips, "dropoff").filter("time IS NOT NULL")
