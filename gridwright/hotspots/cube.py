"""Aggregate events (``time, x, y`` and an optional ``weight``) into a space-time cube keyed by ``cx, cy, step``."""

import math
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, dayofmonth, expr, floor, greatest, lit

from gridwright.functions.shapes import box_contains_point
from gridwright.geometry import Box, Point
from gridwright.operators.layers import measure
from gridwright.plans.checkpoints import materialize_measured

CELL = ("cx", "cy", "step")
DAYS_OF_MONTH = range(1, 32)


@dataclass(frozen=True)
class Cube:
    """A sparse cube: non-empty ``cells`` with their ``value``, the index range of each axis, and summary statistics."""

    cells: DataFrame
    axes: tuple[range, range, range]
    n_filled: int
    total: int
    total_squares: int

    @classmethod
    def from_counts(cls, cells: DataFrame, axes: tuple[range, range, range]) -> "Cube":
        value = col("value").cast("decimal(19,0)")
        cells, metrics = materialize_measured(
            cells, n=F.count("*"), total=F.sum(value), squares=F.sum(value * value)
        )
        return cls(
            cells,
            axes,
            metrics["n"],
            int(metrics["total"] or 0),
            int(metrics["squares"] or 0),
        )

    @property
    def size(self) -> int:
        return math.prod(map(len, self.axes))

    @property
    def steps(self) -> range:
        return self.axes[2]

    def holds(self) -> Column:
        """Check whether a row's cell is within the cube's bounds."""
        return expr(
            " AND ".join(
                f"{name} BETWEEN {axis[0]} AND {axis[-1]}"
                for name, axis in zip(CELL, self.axes)
            )
        )

    def number(self) -> Column:
        """Return the zero-based linear index of a row's cell, ordered by step, cx and cy."""
        xs, ys, steps = self.axes
        return expr(
            f"((step - ({steps[0]})) * {len(xs)}L + cx - ({xs[0]})) * {len(ys)} + cy - ({ys[0]})"
        )

    def every_cell(self) -> DataFrame:
        xs, ys, steps = self.axes
        return self.cells.sparkSession.range(self.size).selectExpr(
            f"int(id div {len(ys)} % {len(xs)} + ({xs[0]})) AS cx",
            f"int(id % {len(ys)} + ({ys[0]})) AS cy",
            f"int(id div {len(xs) * len(ys)} + ({steps[0]})) AS step",
        )


@dataclass(frozen=True)
class CubeLayout:
    """A fixed cube layout that makes runs comparable. ``steps`` holds the time step indices, beginning at ``start``."""

    area: Box
    cells_per_unit: int
    start: datetime
    step: timedelta
    steps: range

    @property
    def axes(self) -> tuple[range, range, range]:
        min_x, min_y, max_x, max_y = (
            math.floor(bound * self.cells_per_unit) for bound in self.area
        )
        return range(min_x, max_x + 1), range(min_y, max_y + 1), self.steps

    def count(self, events: DataFrame) -> DataFrame:
        """Aggregate events into a value per non-empty cell. Also supports streaming DataFrames."""
        start, end = (
            f"TIMESTAMP_NTZ '{time}'"
            for time in (self.start, self.start + len(self.steps) * self.step)
        )
        step = f"int((time - {start}) div make_dt_interval(0, 0, 0, {self.step.total_seconds()})) + {self.steps[0]}"
        in_period = events.filter(f"time >= {start} AND time < {end}")
        in_bounds = in_period.filter(box_contains_point(self.area, Point.columns()))
        return _sum_per_cell(
            in_bounds, *grid_cell_columns(self.cells_per_unit), expr(step)
        )

    def cube(self, events: DataFrame) -> Cube:
        return Cube.from_counts(self.count(events), self.axes)


def grid_cell_columns(cells_per_unit: int) -> list[Column]:
    """Return the cell indices ``cx`` and ``cy`` for a grid with its origin at (0, 0)."""
    return [
        floor(col(axis) * cells_per_unit).cast("int").alias(f"c{axis}") for axis in "xy"
    ]


def fit_cube(events: DataFrame, cells_per_unit: int) -> tuple[Cube, Box | None]:
    """Return a day-of-month cube and the events' extent, with the grid origin at the extent's lower left corner.

    An event on a cell boundary is assigned to the lower cell. Each spatial axis has one padding cell at its upper end.
    """
    _, extent = measure(events)
    box = extent or Box(0.0, 0.0, 0.0, 0.0)

    def get_cell_index(coordinate: str, low: float) -> Column:
        return greatest(
            ceil((col(coordinate) - low) * cells_per_unit) - 1, lit(0)
        ).cast("int")

    def build_axis(low: float, high: float) -> range:
        return range(math.floor((high - low) * cells_per_unit) + 2)

    cells = _sum_per_cell(
        events,
        get_cell_index("x", box.min_x),
        get_cell_index("y", box.min_y),
        dayofmonth("time"),
    )
    return (
        Cube.from_counts(
            cells,
            (
                build_axis(box.min_x, box.max_x),
                build_axis(box.min_y, box.max_y),
                DAYS_OF_MONTH,
            ),
        ),
        extent,
    )


def _sum_per_cell(events: DataFrame, *cell_cols: Column) -> DataFrame:
    value = F.sum("weight") if "weight" in events.columns else F.count("*")
    return events.groupBy(
        *(index.alias(name) for name, index in zip(CELL, cell_cols))
    ).agg(value.alias("value"))
