"""Spatial predicates and measurements for points, boxes and circles. At least one argument must be column-based."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, greatest, least, lit, sqrt, struct

from gridwright.geometry import Box, Circle, Coordinate, Point


def as_array(shapes: Sequence[Point | Box]) -> Column:
    """Convert a short list of constant shapes to a literal array of structs."""
    fields = (
        [lit(float(value)).alias(name) for name, value in shape._asdict().items()]
        for shape in shapes
    )
    return array(*map(struct, fields))


def box_from_corners(
    x1: Column | str, y1: Column | str, x2: Column | str, y2: Column | str
) -> Box:
    """Build a box from two opposite corners, given in either order."""
    return Box(least(x1, x2), least(y1, y2), greatest(x1, x2), greatest(y1, y2))


def box_contains_point(box: Box, point: Point) -> Column:
    return (
        (point.x >= box.min_x)
        & (point.x <= box.max_x)
        & (point.y >= box.min_y)
        & (point.y <= box.max_y)
    )


def box_contains_box(outer: Box, inner: Box) -> Column:
    """Check whether ``outer`` contains ``inner``. Bounds are inclusive, so a box contains itself."""
    within_x = (inner.min_x >= outer.min_x) & (inner.max_x <= outer.max_x)
    return within_x & (inner.min_y >= outer.min_y) & (inner.max_y <= outer.max_y)


def boxes_intersect(a: Box, b: Box) -> Column:
    """Check whether two boxes intersect, including touching at an edge or a corner."""
    return (
        (a.min_x <= b.max_x)
        & (a.max_x >= b.min_x)
        & (a.min_y <= b.max_y)
        & (a.max_y >= b.min_y)
    )


def intersects_any(box: Box, windows: Sequence[Box]) -> Column:
    return reduce(or_, (boxes_intersect(box, window) for window in windows))


def box_intersection(a: Box, b: Box) -> Box:
    """Return the intersection of two boxes, assuming they intersect."""
    a, b = Box(*map(lit, a)), Box(*map(lit, b))
    return Box(
        greatest(a.min_x, b.min_x),
        greatest(a.min_y, b.min_y),
        least(a.max_x, b.max_x),
        least(a.max_y, b.max_y),
    )


def box_area(box: Box) -> Coordinate:
    return (box.max_x - box.min_x) * (box.max_y - box.min_y)


def point_distance(a: Point, b: Point) -> Column:
    return _length(a.x - b.x, a.y - b.y)


def box_distance(box: Box, point: Point) -> Column:
    """Return the minimum distance from the point to the box, or 0 if it is inside or on the boundary."""
    zero = lit(0.0)
    dx = greatest(box.min_x - point.x, zero, point.x - box.max_x)
    dy = greatest(box.min_y - point.y, zero, point.y - box.max_y)
    return _length(dx, dy)


def circle_contains_point(circle: Circle, point: Point) -> Column:
    """Check whether the point is strictly inside the circle, excluding the boundary."""
    return point_distance(point, circle.centre) < circle.radius


def circle_intersects_point(circle: Circle, point: Point) -> Column:
    return point_distance(point, circle.centre) <= circle.radius


def circle_intersects_box(circle: Circle, box: Box) -> Column:
    return box_distance(box, circle.centre) <= circle.radius


def extent_aggregates(box: Box) -> list[Column]:
    """Return aggregate expressions for the bounding box of all boxes in a group."""
    return [
        F.min(box.min_x).alias("min_x"),
        F.min(box.min_y).alias("min_y"),
        F.max(box.max_x).alias("max_x"),
        F.max(box.max_y).alias("max_y"),
    ]


def _length(dx: Column, dy: Column) -> Column:
    return sqrt(dx * dx + dy * dy)
