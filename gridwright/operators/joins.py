"""Spatial joins. Candidate pairs come from ``bounds_join``; this module refines them with exact predicates.

Results have the columns of both layers, with the window's geometry columns prefixed by ``w_``.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from gridwright.functions import polygons, shapes, strips
from gridwright.geometry import BOUNDS, Box, get_bounds, infer_shape_kind, shape_columns
from gridwright.operators.cell_join import (
    OBJECT_BOUNDS,
    WINDOW,
    WINDOW_BOUNDS,
    Refiner,
    points_outside,
)
from gridwright.operators.layers import bounding_boxes, buffer
from gridwright.operators.nearest import shape_distance
from gridwright.operators.ranges import check_predicate
from gridwright.operators.repeats import match_shapes
from gridwright.plans.checkpoints import materialize
from gridwright.plans.shaping import with_pinned_columns

_BOX_AS_RINGS = """array(array(
    named_struct('x', min_x, 'y', min_y), named_struct('x', max_x, 'y', min_y), named_struct('x', max_x, 'y', max_y),
    named_struct('x', min_x, 'y', max_y), named_struct('x', min_x, 'y', min_y)))"""


def spatial_join(
    objects: DataFrame,
    windows: DataFrame,
    predicate: str = "contains",
    on: Sequence[str] = (),
) -> DataFrame:
    """Join points, boxes or polygons to the boxes or polygons that contain or intersect them.

    Boxes include their boundary. A polygon contains only points in its interior, but may share a boundary
    with a polygon or box that it contains. The ``bounds`` predicate matches all shapes whose bounding boxes
    intersect. The rings of polygon windows are dropped from the result.
    """
    check_predicate(predicate)
    if infer_shape_kind(objects) == "circles" or infer_shape_kind(windows) in (
        "points",
        "circles",
    ):
        raise ValueError(
            "windows must be boxes or polygons; use distance_join for points and circles"
        )
    if predicate == "bounds" or infer_shape_kind(windows) == "boxes":
        return match_shapes(
            objects,
            bounding_boxes(windows),
            _box_window_refiner(objects, predicate),
            on,
        )
    if infer_shape_kind(objects) == "points":
        return locate_points(
            objects, index_polygons(windows), predicate == "meets", on
        ).drop("on_edge")
    return relate_polygons(objects, index_polygons(windows), predicate, on)


def distance_join(
    objects: DataFrame, centres: DataFrame, radius: float, include_rim: bool = False
) -> DataFrame:
    """Join each centre to the shapes closer than ``radius``, adding the distance as ``dist``."""

    def filter_by_distance(pairs: DataFrame) -> DataFrame:
        distances = pairs.withColumn(
            "dist", shape_distance(infer_shape_kind(objects), "w_x", "w_y")
        )
        return distances.filter(
            col("dist") <= radius if include_rim else col("dist") < radius
        )

    return match_shapes(objects, buffer(centres, radius), filter_by_distance).drop(
        "w_radius", *WINDOW_BOUNDS
    )


def square_join(objects: DataFrame, centres: DataFrame, half_side: float) -> DataFrame:
    """Approximate ``distance_join`` by matching shapes whose bounds intersect the square around each centre."""
    return match_shapes(objects, buffer(centres, half_side)).drop(
        "w_radius", *WINDOW_BOUNDS
    )


def overlapping_boxes(boxes: DataFrame, id_column: str) -> DataFrame:
    """Self-join boxes to find intersecting pairs, lower id first, with their ``relation`` and overlap area."""
    boxes = boxes.select(id_column, *BOUNDS)
    pairs = match_shapes(boxes, boxes).withColumnRenamed(WINDOW + id_column, "other_id")

    box, other = Box.columns(), Box.columns(WINDOW)
    contains = shapes.box_contains_box(box, other)
    within = shapes.box_contains_box(other, box)
    relation = (
        when(contains & within, "equal")
        .when(contains, "contains")
        .when(within, "within")
        .otherwise("meets")
    )
    return pairs.filter(col(id_column) < col("other_id")).select(
        id_column,
        "other_id",
        relation.alias("relation"),
        shapes.box_area(shapes.box_intersection(box, other)).alias("overlap_area"),
    )


def find_unmatched(
    objects: DataFrame, windows: DataFrame, id_column: str, predicate: str = "meets"
) -> DataFrame:
    """Return the objects that match no window. Ids must be unique, which also avoids hot keys in the anti-join."""
    check_predicate(predicate)
    distinct_windows = windows.select(*shape_columns(windows)).distinct()
    if infer_shape_kind(objects) == "points" and infer_shape_kind(windows) == "boxes":
        return points_outside(objects, materialize(distinct_windows))
    matched = spatial_join(
        objects.select(id_column, *shape_columns(objects)), distinct_windows, predicate
    )
    return objects.join(matched.select(id_column).distinct(), id_column, "left_anti")


def index_polygons(layer: DataFrame) -> DataFrame:
    """Replace ``rings`` with a materialized ``edge_index`` so the polygons can be reused as windows across joins."""
    return materialize(
        layer.withColumn("edge_index", strips.strip_index()).drop("rings")
    )


def locate_points(
    points: DataFrame,
    indexed_polygons: DataFrame,
    include_edges: bool,
    on: Sequence[str] = (),
) -> DataFrame:
    """Join points to the indexed polygons that contain them, optionally including boundary points (``on_edge``)."""
    return match_shapes(
        points,
        indexed_polygons,
        partial(keep_points_inside, include_edges=include_edges),
        on,
    )


def keep_points_inside(pairs: DataFrame, include_edges: bool = False) -> DataFrame:
    """Filter (point, indexed polygon) pairs with an exact point-in-polygon test."""
    with_edges = with_pinned_columns(
        pairs, _edges=strips.strip_at("edge_index", "y")
    ).drop("edge_index")
    located = with_pinned_columns(with_edges, _side=polygons.locate_point("_edges"))
    matched = located.filter("_side >= 0" if include_edges else "_side > 0")
    return matched.withColumn("on_edge", col("_side") == 0).drop("_edges", "_side")


def relate_polygons(
    objects: DataFrame,
    indexed_polygons: DataFrame,
    predicate: str,
    on: Sequence[str] = (),
    flags: Sequence[str] = (),
) -> DataFrame:
    """Join polygons or boxes to the indexed polygons that contain or intersect them.

    ``flags`` lists additional predicates to evaluate and add as columns.
    """
    rings = "rings" if infer_shape_kind(objects) == "polygons" else _BOX_AS_RINGS
    relations = polygons.polygon_relations(
        "_outer", rings, OBJECT_BOUNDS, [predicate, *flags]
    )

    def refine_pairs(pairs: DataFrame) -> DataFrame:
        if predicate == "contains":
            pairs = pairs.filter(
                shapes.box_contains_box(Box.columns(WINDOW), Box.columns())
            )
        with_edges = strips.with_edges_between(
            pairs, "min_y", "max_y", _outer="edge_index"
        )
        matched = with_pinned_columns(with_edges, _relations=relations).filter(
            col("_relations")[predicate]
        )
        return matched.select("*", *(f"_relations.{name}" for name in flags)).drop(
            "_outer", "_relations"
        )

    return match_shapes(objects, indexed_polygons, refine_pairs, on)


def _box_window_refiner(objects: DataFrame, predicate: str) -> Refiner | None:
    """Return the exact filter for objects whose bounds intersect a box window, or None if none is needed."""
    is_contained = shapes.box_contains_box(Box.columns(WINDOW), get_bounds(objects))
    if predicate == "contains" and infer_shape_kind(objects) != "points":
        return lambda pairs: pairs.filter(is_contained)
    if predicate == "meets" and infer_shape_kind(objects) == "polygons":
        intersects = is_contained | polygons.polygon_intersects_box(
            "rings", WINDOW_BOUNDS
        )
        return (
            lambda pairs: with_pinned_columns(pairs, _meets=intersects)
            .filter("_meets")
            .drop("_meets")
        )
    return None
