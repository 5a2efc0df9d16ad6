"""Extract a region's outline from the edges of its constituent polygons.

An edge is part of the outline wherever the region lies on exactly one side of it. Each edge is paired with the nearby
edges of every polygon, including its own. These pairs yield events where a polygon starts or stops covering the edge's
left and right sides (see ``functions.edges``), and a single window over the events splits the edge into segments.
Every step operates on edge-level rows, so the work is distributed across tasks regardless of polygon or region size.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    lead,
    sort_array,
)

from gridwright.functions import edges as edge
from gridwright.functions import strips
from gridwright.functions.edges import LEFT, RIGHT, Turns
from gridwright.geometry import RINGS_TYPE
from gridwright.kernels.rings import GAP_PER_COORDINATE, GAP_PER_LENGTH, link_rings
from gridwright.plans.shaping import with_pinned_columns

# Event types: how an edge of the other polygon relates to this edge. All except TOUCHES toggle side coverage.
TOUCHES = 1
ENCLOSES = 2
_CROSSES = 3
_STARTS_ALONG = 4
_ENDS_ALONG = 5


def side_events(
    edges: DataFrame, edge_index: str, carried: Sequence[str] = ()
) -> DataFrame:
    """Compute the sweep events along each edge ``e`` of a ``_shape`` from the ``other`` polygon's ``edge_index``.

    Each event has a type (``cause``), a position (``t, x1, y1``) and the ``sides`` that it toggles. Where collinear
    edges overlap, only the first in sort order may contribute to the outline; ``senior`` is +1 where an overlap
    with an earlier edge starts and -1 where it ends.
    """
    search_box = edge.bounds("e").open_to_the_right()
    pairs = strips.explode_edges_between(
        edges, edge_index, search_box.min_y, search_box.max_y, "f"
    ).filter(edge.bbox_intersects("f", search_box))
    t = f"coalesce({edge.fraction_at('e', 'vertex_x', 'vertex_y')}, {edge.interpolate_zero_crossing('e_start', 'e_end')})"
    sort_key = "({0}.x1, {0}.y1, {0}.x2, {0}.y2, {1} AS owner, {0}.no)"
    events = with_pinned_columns(
        _classify_edge_pairs(pairs.select(*carried, "_shape", "other", "e", "f")),
        t=expr(f"greatest({t}, 0D)"),
        f_first=expr(
            f"{sort_key.format('f', 'other')} < {sort_key.format('e', '_shape')}"
        ),
    )
    is_collinear = f"cause IN ({_STARTS_ALONG}, {_ENDS_ALONG})"
    is_overlap_start = f"(cause = {_STARTS_ALONG}) = ({edge.alignment('e', 'f')} > 0D)"

    def build_coordinate_sql(axis: str) -> str:
        # Both edges compute their intersection from the one that sorts first, so their segments share an exact endpoint.
        return f"""CASE
            WHEN t = 0D OR e.{axis}1 = e.{axis}2 THEN e.{axis}1
            WHEN vertex_{axis} IS NOT NULL THEN vertex_{axis}
            WHEN f_first OR f.{axis}1 = f.{axis}2
                THEN f.{axis}1 + {edge.interpolate_zero_crossing("f_start", "f_end")} * (f.{axis}2 - f.{axis}1)
            ELSE e.{axis}1 + t * (e.{axis}2 - e.{axis}1) END"""

    return events.filter("t < 1D").selectExpr(
        *carried,
        "_shape",
        "other",
        "cause",
        "e.no AS edge",
        "t",
        f"{build_coordinate_sql('x')} AS x1",
        f"{build_coordinate_sql('y')} AS y1",
        "e.x2 AS end_x",
        "e.y2 AS end_y",
        f"CASE WHEN {is_collinear} THEN {RIGHT} WHEN cause = {TOUCHES} THEN 0 ELSE {LEFT | RIGHT} END AS sides",
        f"IF({is_collinear} AND f_first, IF({is_overlap_start}, 1, -1), 0) AS senior",
    )


def self_edge_events(shapes: DataFrame, carried: Sequence[str]) -> DataFrame:
    """Emit one event per edge of a simple ring, whose interior is always on the side given by its ``winding``."""
    return shapes.select(*carried, "_shape", "winding", inline("edges")).selectExpr(
        *carried,
        "_shape",
        "_shape AS other",
        "no AS edge",
        "0D AS t",
        "x1",
        "y1",
        "x2 AS end_x",
        "y2 AS end_y",
        f"IF(winding > 0, {LEFT}, {RIGHT}) AS sides",
        "0 AS senior",
    )


def sweep(
    events: DataFrame, carried: Sequence[str], in_region: Callable[[Column], Column]
) -> DataFrame:
    """Split edges into segments at their events, flagging boundary segments with ``bounds``.

    A boundary ``segment`` has the region on its left; the others have it on neither side. ``in_region`` tests
    whether a location is in the region, given the XOR of the ``xxhash64`` of the polygons that cover it.
    Two toggles by the same polygon cancel out in the XOR.
    """
    edge_window = Window.partitionBy(*carried, "_shape", "edge").orderBy(
        "t", "x1", "y1"
    )
    running_window = edge_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def is_covered(side: int) -> Column:
        return in_region(
            expr(f"bit_xor(IF((sides & {side}) != 0, xxhash64(other), 0))").over(
                running_window
            )
        )

    segments = events.filter("sides != 0").select(
        *carried,
        "x1",
        "y1",
        coalesce(lead("x1").over(edge_window), "end_x").alias("x2"),
        coalesce(lead("y1").over(edge_window), "end_y").alias("y2"),
        (
            (lead("t", default=1.0).over(edge_window) > col("t"))
            & (F.sum("senior").over(running_window) == 0)
        ).alias("drawn"),
        is_covered(LEFT).alias("on_left"),
        is_covered(RIGHT).alias("on_right"),
    )
    oriented_segment = "IF(on_right, struct(x2 AS x1, y2 AS y1, x1 AS x2, y1 AS y2), struct(x1, y1, x2, y2))"
    non_interior = segments.filter(
        "drawn AND (x1 != x2 OR y1 != y2) AND NOT (on_left AND on_right)"
    )
    return non_interior.selectExpr(
        *carried, f"{oriented_segment} AS segment", "on_left OR on_right AS bounds"
    )


def outline_aggregates() -> list[Column]:
    """Return the ``area``, ``outline_length`` and ``rings`` aggregates over an outline's ``segment`` rows.

    Evaluation fails if the outline is not closed. Area and length are plain sums; segments are collected only if
    ``rings`` is selected. All rows of an outline must share the same ``origin``, a nearby x coordinate that
    preserves precision for small areas far from x = 0.
    """
    length = f"coalesce(sum({edge.length('segment')}), 0D)"
    area = "coalesce(sum(((segment.x1 - origin) + (segment.x2 - origin)) / 2 * (segment.y2 - segment.y1)), 0D)"
    gap = "abs(sum(segment.x2 - segment.x1)) + abs(sum(segment.y2 - segment.y1))"
    tolerance = f"{GAP_PER_LENGTH} * {length} + {GAP_PER_COORDINATE} * sum(abs(segment.x1) + abs(segment.y1))"
    return [
        expr(
            f"IF({gap} > {tolerance}, raise_error('an outline is open near x = ' || min(origin)), {area}) AS area"
        ),
        expr(f"{length} AS outline_length"),
        arrow_udf(link_rings, RINGS_TYPE)(sort_array(collect_list("segment"))).alias(
            "rings"
        ),
    ]


def _classify_edge_pairs(edge_pairs: DataFrame) -> DataFrame:
    """Return one row per event type (``cause``) that ``f`` produces along ``e``, with its vertex if it is at one."""
    turns = Turns(*Turns._fields)
    is_collinear = f"{edge.is_collinear(turns)} AND {edge.has_length('e')} AND {edge.has_length('f')}"
    event_types = f"""array(
        IF(_shape < other AND {edge.intersects("e", "f", turns)}, {TOUCHES}, 0),
        IF({edge.crosses_start_ray("e", "f", turns)}, {ENCLOSES}, 0),
        IF({edge.crosses_offset_path(turns)}, {_CROSSES}, IF({is_collinear}, {_STARTS_ALONG}, 0)),
        IF({is_collinear}, {_ENDS_ALONG}, 0))"""

    def build_vertex_sql(axis: str) -> str:
        return f"""CASE
            WHEN cause IN ({TOUCHES}, {ENCLOSES}) THEN e.{axis}1
            WHEN cause != {_ENDS_ALONG} AND f_start = 0D THEN f.{axis}1
            WHEN f_end = 0D THEN f.{axis}2 END AS vertex_{axis}"""

    return (
        edge_pairs.withColumn("turns", expr(Turns.compiled_array("e", "f")))
        .selectExpr(
            "*",
            *(
                f"{value} AS {name}"
                for name, value in Turns.listed("turns")._asdict().items()
            ),
        )
        .selectExpr("*", f"explode({event_types}) AS cause")
        .filter("cause != 0")
        .selectExpr("*", build_vertex_sql("x"), build_vertex_sql("y"))
    )
