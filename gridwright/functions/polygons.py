"""Polygon functions. Arguments are column names or SQL expressions.

A polygon consists of its boundary and its interior, defined by the even-odd rule over all rings, so holes,
winding order and self-intersecting rings need no special handling.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from gridwright.functions import edges as edge
from gridwright.functions.edges import LEFT, RIGHT
from gridwright.functions.sql_text import SqlBox, let
from gridwright.functions.strips import strip_index_sql
from gridwright.geometry import Box

MIN_RING_VERTICES = 4
# Crossings at one point can differ by rounding error. Events up to this t count as coincident with ``here``.
_JUST_AFTER_EVENT = "here.t * (1D + 1E-10)"


def ring_validation_error(rings: str = "rings") -> Column:
    """Return the error code for invalid rings (missing, short_ring, bad_vertex or open_ring), or null if valid."""
    return expr(f"""CASE
        WHEN {rings} IS NULL OR size({rings}) = 0 THEN 'missing'
        WHEN exists({rings}, ring -> ring IS NULL OR size(ring) < {MIN_RING_VERTICES}) THEN 'short_ring'
        WHEN exists({rings}, ring -> {has_invalid_position('ring')}) THEN 'bad_vertex'
        WHEN exists({rings}, ring -> ring[0].x != element_at(ring, -1).x OR ring[0].y != element_at(ring, -1).y)
            THEN 'open_ring' END""")


def has_invalid_position(positions: str) -> str:
    """Return SQL that tests whether an ``array<struct<x, y>>`` has a null, NaN or infinite entry.

    NaN sorts above infinity, and ``array_contains`` returns null rather than false if the array contains a null.
    """
    return " OR ".join(
        f"array_max({coords}) >= double('Infinity') OR array_contains({coords}, double('-Infinity')) IS NOT FALSE"
        for coords in (f"{positions}.x", f"{positions}.y")
    )


def has_self_crossing(rings: str = "rings") -> Column:
    """Test whether any two edges cross at a point interior to both. Only edges in the same strip are compared."""
    has_crossing = f"exists(strip, e -> exists(strip, f -> e.no + 1 < f.no AND {edge.crosses('e', 'f')}))"
    return expr(f"exists({strip_index_sql(rings)}.strips, strip -> {has_crossing})")


def simple_ring_orientation(rings: str = "rings", edges: str = "edges") -> Column:
    """Return 1 for a single anticlockwise star-shaped ring, -1 for a clockwise one, and 0 for any other polygon.

    The ring must wind exactly once around its vertex centroid without reversing, which guarantees it is simple.
    """
    mean_x, mean_y = (
        f"aggregate({edges}.{axis}1, 0D, (total, v) -> total + v) / size({edges})"
        for axis in "xy"
    )
    sign_sum = f"aggregate({edges}, 0D, (total, e) -> total + signum({edge.orientation('e', 'hub.x', 'hub.y')}))"
    winds_once = f"size(filter({edges}, e -> (e.y1 > hub.y) != (e.y2 > hub.y))) = 2"
    winding = let(
        "hub",
        f"struct({mean_x} AS x, {mean_y} AS y)",
        f"IF({winds_once}, int({sign_sum} / size({edges})), 0)",
    )
    return expr(f"IF(size({rings}) = 1, {winding}, 0)")


def polygon_bounds(rings: str = "rings") -> Box:
    """Return the bounding box of the vertices of all rings."""
    return Box(
        *(
            expr(f"array_{agg}(flatten({rings}).{axis})")
            for agg in ("min", "max")
            for axis in "xy"
        )
    )


def locate_point(edges: str, x: str = "x", y: str = "y") -> Column:
    """Return 1 if the point is inside the polygon, 0 if on its boundary, and -1 if outside.

    ``edges`` must include every edge whose y-range contains ``y``.
    """
    return expr(f"int({edge.locate(edges, x, y)})")


def polygon_distance(rings: str, bounds: SqlBox, x: str, y: str) -> Column:
    """Return the distance from a point to the polygon: 0 if inside, or to the hole's boundary if in a hole."""
    min_distance = f"array_min(transform(sides, e -> {edge.distance('e', x, y)}))"
    is_inside = f"{bounds.holds(x, y)} AND {edge.locate('sides', x, y)} >= 0D"
    return expr(
        let("sides", edge.from_rings(rings), f"IF({is_inside}, 0D, {min_distance})")
    )


def polygon_intersects_box(rings: str, box: SqlBox) -> Column:
    """Test whether the polygon and the box share at least one point."""
    contains_corner = f"{edge.locate('sides', box.min_x, box.min_y)} > 0D"
    intersects = (
        f"exists(sides, e -> {edge.intersects_box('e', box)}) OR {contains_corner}"
    )
    return expr(let("sides", edge.from_rings(rings), intersects))


def polygons_intersect(a: str, b: str, overlap: SqlBox) -> Column:
    """Test whether two polygons share at least one point.

    ``overlap`` is the intersection of their bounding boxes; ``a`` and ``b`` are their edges that overlap its y-range.
    """
    edges_intersect = let(
        "near",
        f"filter({a}, e -> {edge.bbox_intersects('e', overlap)})",
        _any_edges_intersect("near", b),
    )
    return expr(
        f"{_any_vertex_within(a, b, overlap)} OR {_any_vertex_within(b, a, overlap)} OR {edges_intersect}"
    )


def polygon_relations(
    outer: str, inner_rings: str, inner_bounds: SqlBox, relations: Sequence[str]
) -> Column:
    """Return a struct with one boolean for each of the ``relations`` between an outer and an inner polygon.

    ``meets`` is true if they intersect, and ``contains`` if the outer polygon covers every point of the inner one,
    including shared boundaries. ``outer`` holds the outer edges that overlap the y-range of ``inner_bounds``.
    The cheapest checks run first: one point-in-polygon test suffices if no outer edge is nearby, and the full
    edge sweep runs only for polygons whose boundaries touch.
    """
    intersects_boundary = f"{_any_edges_intersect('near', 'sides')} OR {_any_vertex_within('near', 'sides', inner_bounds)}"
    predicates = {
        "meets": f"{_any_vertex_within('sides', outer, inner_bounds)} OR {intersects_boundary}",
        "contains": f"""CASE
            WHEN NOT forall(sides, e -> {edge.locate(outer, "e.x1", "e.y1")} >= 0D) THEN false
            WHEN NOT ({intersects_boundary}) THEN true
            ELSE NOT {_violates_containment("sides", outer, "near")} END""",
    }

    def build_flags_struct(exprs: dict[str, str]) -> str:
        return (
            "named_struct("
            + ", ".join(f"'{name}', {exprs[name]}" for name in relations)
            + ")"
        )

    contains_corner = (
        f"{edge.locate(outer, inner_bounds.min_x, inner_bounds.min_y)} > 0D"
    )
    fast_path = let(
        "inside",
        contains_corner,
        build_flags_struct(dict.fromkeys(predicates, "inside")),
    )
    slow_path = let(
        "sides", edge.from_rings(inner_rings), build_flags_struct(predicates)
    )
    candidate_edges = f"filter({outer}, e -> {edge.bbox_intersects('e', inner_bounds)})"
    return expr(
        let("near", candidate_edges, f"IF(size(near) = 0, {fast_path}, {slow_path})")
    )


def _any_edges_intersect(a: str, b: str) -> str:
    return f"exists({a}, e -> exists({b}, f -> {edge.intersects('e', 'f')}))"


def _any_vertex_within(a: str, b: str, box: SqlBox) -> str:
    return f"exists({a}, e -> {box.holds('e.x1', 'e.y1')} AND {edge.locate(b, 'e.x1', 'e.y1')} >= 0D)"


def _violates_containment(inner: str, outer: str, candidate_edges: str) -> str:
    """Sweep the inner edges and the nearby outer ``candidate_edges``, checking containment just after each event.

    No part of an inner edge may lie outside the outer polygon or have the inner polygon on an uncovered side.
    No part of the outer boundary may pass through the inner polygon's interior; duplicate edges cancel in pairs.
    """
    inner_events = "events[0]"
    outer_events = "events[1]"
    has_uncovered_side = (
        f"({_side_mask(inner_events)} & ~{_side_mask(outer_events)}) != 0"
    )
    is_outside = (
        f"{_side_mask(outer_events)} = 0 AND {_collinear_edge_count(outer_events)} = 0"
    )
    crosses_interior = f"{_side_mask(inner_events)} = {LEFT | RIGHT} AND {_collinear_edge_count(outer_events)} % 2 = 1"
    is_violation = f"IF(nth < size({inner}), {has_uncovered_side} OR {is_outside}, {crosses_interior})"
    events = f"transform(both_shapes, shape -> {edge.side_events('e', 'shape')})"
    has_violation = let(
        "events",
        events,
        f"exists(flatten(events), here -> {_JUST_AFTER_EVENT} < 1D AND {is_violation})",
    )
    edge_violations = f"transform(concat({inner}, {_select_endpoints(candidate_edges)}), (e, nth) -> {edge.has_length('e')} AND {has_violation})"
    return let(
        "both_shapes",
        f"array({inner}, {_select_endpoints(outer)})",
        f"array_contains({edge_violations}, true)",
    )


def _select_endpoints(edges: str) -> str:
    return f"transform({edges}, e -> struct(e.x1, e.y1, e.x2, e.y2))"


def _side_mask(events: str) -> str:
    return f"aggregate({events}, 0, (bits, event) -> IF(event.t <= {_JUST_AFTER_EVENT}, bits ^ event.sides, bits))"


def _collinear_edge_count(events: str) -> str:
    return f"aggregate({events}, 0, (along, event) -> IF(event.t <= {_JUST_AFTER_EVENT}, along + event.along, along))"
