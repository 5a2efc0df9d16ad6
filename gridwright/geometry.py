"""The data model: shapes are plain columns, and a layer is a DataFrame of one kind of shape.

========  ==========================================================================
points    ``x, y``
boxes     ``min_x, min_y, max_x, max_y``
circles   ``x, y, radius`` and the box columns
polygons  ``rings`` (shell and holes, using the even-odd rule) and the box columns
========  ==========================================================================

Coordinates are planar. All other columns are passed through as attributes. The tuples below hold either
numbers (e.g. a query window) or columns (the shape in each row), so the same predicates work for both.
"""

from __future__ import annotations

from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

POSITION = ("x", "y")
BOUNDS = ("min_x", "min_y", "max_x", "max_y")
BOUNDS_SCHEMA = "min_x double, min_y double, max_x double, max_y double"
RINGS_TYPE = "array<array<struct<x:double,y:double>>>"

Coordinate = float | Column
Kind = Literal["points", "boxes", "circles", "polygons"]


class Point(NamedTuple):
    x: Coordinate
    y: Coordinate

    @classmethod
    def columns(cls, prefix: str = "") -> Point:
        return cls(*(col(prefix + name) for name in cls._fields))


class Box(NamedTuple):
    """An axis-aligned rectangle with inclusive bounds."""

    min_x: Coordinate
    min_y: Coordinate
    max_x: Coordinate
    max_y: Coordinate

    @classmethod
    def columns(cls, prefix: str = "") -> Box:
        return cls(*(col(prefix + name) for name in cls._fields))

    @property
    def centre(self) -> Point:
        return Point((self.min_x + self.max_x) / 2, (self.min_y + self.max_y) / 2)

    def shifted(self, dx: Coordinate, dy: Coordinate) -> Box:
        return Box(self.min_x + dx, self.min_y + dy, self.max_x + dx, self.max_y + dy)

    def grown(self, margin: Coordinate) -> Box:
        return Box(
            self.min_x - margin,
            self.min_y - margin,
            self.max_x + margin,
            self.max_y + margin,
        )


class Circle(NamedTuple):
    x: Coordinate
    y: Coordinate
    radius: Coordinate

    @classmethod
    def columns(cls, prefix: str = "") -> Circle:
        return cls(*(col(prefix + name) for name in cls._fields))

    @classmethod
    def from_bounds(cls, box: Box) -> Circle:
        """Build a circle from its ``bounds``. The radius uses only the width, so it is centred only for square boxes."""
        radius = (box.max_x - box.min_x) / 2
        return cls(box.min_x + radius, box.min_y + radius, radius)

    @property
    def centre(self) -> Point:
        return Point(self.x, self.y)

    @property
    def bounds(self) -> Box:
        return Box(self.x, self.y, self.x, self.y).grown(self.radius)


def infer_shape_kind(layer: DataFrame) -> Kind:
    """Infer a layer's shape kind from its columns."""
    columns = set(layer.columns)
    if columns.issuperset(BOUNDS):
        if "rings" in columns:
            return "polygons"
        return "circles" if columns.issuperset(Circle._fields) else "boxes"
    if columns.issuperset(POSITION):
        return "points"
    raise ValueError(
        f"not a layer: expected the columns {POSITION} or {BOUNDS}, found {layer.columns}"
    )


def get_bounds(layer: DataFrame) -> Box:
    """Return each row's bounding box, which is degenerate for points."""
    if infer_shape_kind(layer) == "points":
        x, y = Point.columns()
        return Box(x, y, x, y)
    return Box.columns()


def get_centre(layer: DataFrame) -> Point:
    """Return each row's bounding box centre, or the point itself for point layers."""
    return (
        Point.columns() if infer_shape_kind(layer) == "points" else Box.columns().centre
    )


def shape_columns(layer: DataFrame) -> tuple[str, ...]:
    """Return the geometry column names. Rows with equal values in these columns are duplicate shapes."""
    return {
        "points": POSITION,
        "boxes": BOUNDS,
        "circles": (*Circle._fields, *BOUNDS),
        "polygons": (*BOUNDS, "rings"),
    }[infer_shape_kind(layer)]
