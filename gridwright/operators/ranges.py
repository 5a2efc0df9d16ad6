"""Range queries: filter a layer by a query window or circle."""

from collections.abc import Sequence
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode

from gridwright.functions import shapes
from gridwright.functions.polygons import polygon_intersects_box
from gridwright.functions.sql_text import SqlBox, sql_double
from gridwright.geometry import Box, Circle, Point, get_bounds, infer_shape_kind
from gridwright.operators.layers import CORNERS, as_boxes

# contains: the shape is fully within the window. meets: the shape intersects it. bounds: its bounding box does.
PREDICATES = ("contains", "meets", "bounds")


def check_predicate(predicate: str) -> None:
    if predicate not in PREDICATES:
        raise ValueError(
            f"unknown predicate {predicate!r}; expected one of {', '.join(PREDICATES)}"
        )


def in_window(layer: DataFrame, window: Box, predicate: str = "contains") -> DataFrame:
    """Return the shapes that match a window, boundary included. Filters on stored columns are pushed down."""
    return layer.filter(matches_window(layer, window, predicate))


def matches_window(layer: DataFrame, window: Box, predicate: str) -> Column:
    return _matches(layer, window, SqlBox(*map(sql_double, window)), predicate)


def boxes_in_window(
    df: DataFrame,
    window: Box,
    predicate: str = "contains",
    corners: Sequence[str] = CORNERS,
) -> DataFrame:
    """Apply ``in_window`` to boxes stored as two corners in either order.

    A filter on the minimum of two columns cannot be pushed down to the scan, so the raw corners are filtered too.
    """
    x1, y1, x2, y2 = map(col, corners)
    combine = and_ if predicate == "contains" else or_
    for first, second, low, high in (
        (x1, x2, window.min_x, window.max_x),
        (y1, y2, window.min_y, window.max_y),
    ):
        df = df.filter(
            combine(first >= low, second >= low)
            & combine(first <= high, second <= high)
        )
    return in_window(as_boxes(df, corners), window, predicate)


def in_windows(
    layer: DataFrame, windows: Sequence[Box], predicate: str = "contains"
) -> DataFrame:
    """Query a short list of windows in one scan; ``window_no`` is the list index. Use a join for many windows."""
    candidates = layer.filter(shapes.intersects_any(get_bounds(layer), windows))
    pairs = candidates.select(
        "*", posexplode(shapes.as_array(windows)).alias("window_no", "_window")
    )
    return pairs.filter(
        _matches(layer, Box.columns("_window."), SqlBox.columns("_window."), predicate)
    ).drop("_window")


def in_circle(points: DataFrame, circle: Circle) -> DataFrame:
    """Return the points in or on a circle, with their ``dist`` from the centre and a strictly ``inside`` flag."""
    candidates = points.filter(
        shapes.box_contains_point(circle.bounds, Point.columns())
    )
    with_distance = candidates.withColumn(
        "dist", shapes.point_distance(Point.columns(), circle.centre)
    )
    return with_distance.filter(col("dist") <= circle.radius).withColumn(
        "inside", col("dist") < circle.radius
    )


def _matches(
    layer: DataFrame, window: Box, window_sql: SqlBox, predicate: str
) -> Column:
    check_predicate(predicate)
    is_contained = shapes.box_contains_box(window, get_bounds(layer))
    bounds_intersect = shapes.boxes_intersect(get_bounds(layer), window)
    if predicate == "contains":
        return is_contained
    if predicate == "meets" and infer_shape_kind(layer) == "polygons":
        return bounds_intersect & (
            is_contained | polygon_intersects_box("rings", window_sql)
        )
    if predicate == "meets" and infer_shape_kind(layer) == "circles":
        return bounds_intersect & shapes.circle_intersects_box(Circle.columns(), window)
    return bounds_intersect
