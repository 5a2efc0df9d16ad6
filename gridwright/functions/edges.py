"""SQL fragments for line segments (edges), used to build the polygon functions.

An edge is a ``struct<x1, y1, x2, y2>``. Arguments and results are SQL strings (see ``sql_text``).
Predicates use the exact sign of a cross product, never a computed intersection point, so results for
adjacent edges are consistent even when the edges are nearly collinear.
"""

from typing import NamedTuple

from gridwright.functions.exact import dot_product
from gridwright.functions.sql_text import SqlBox, nested_if, let

# Bit flags for the two sides of a directed edge.
LEFT, RIGHT = 1, 2
# A difference of two products is accurate to 11 digits if it is at least this fraction of their magnitude.
_CANCELLATION_THRESHOLD = "1E-4"


def from_rings(rings: str, **extra_fields: str) -> str:
    """Return the edges of all rings. ``extra_fields`` may use ring index ``r`` and endpoints ``ring[i]`` and ``v``."""
    fields = {
        "x1": "ring[i].x",
        "y1": "ring[i].y",
        "x2": "v.x",
        "y2": "v.y",
        **extra_fields,
    }
    struct_args = ", ".join(f"'{name}', {value}" for name, value in fields.items())
    return f"""flatten(transform({rings}, (ring, r) ->
        transform(slice(ring, 2, greatest(size(ring), 0)), (v, i) -> named_struct({struct_args}))))"""


def orientation(e: str, x: str, y: str) -> str:
    """Return a positive value if the point is left of the edge's line, negative if right, and 0 if collinear.

    The sign is exact. Plain double arithmetic is used unless the products nearly cancel (after Shewchuk, 1997). The
    exact fallback is a large expression, so callers that need many orientations loop over a single copy of it.
    """
    x1 = f"{e}.x1"
    y1 = f"{e}.y1"
    x2 = f"{e}.x2"
    y2 = f"{e}.y2"
    exact = dot_product(
        [x1, x2, x, f"-{x2}", f"-({x})", f"-{x1}"], [y2, y, y1, y1, y2, y]
    )
    return f"IF({_is_orientation_reliable(e, x, y)}, {_approx_orientation(e, x, y)}, {exact})"


def _is_orientation_reliable(e: str, x: str, y: str) -> str:
    product = f"({e}.x2 - {e}.x1) * ({y} - {e}.y1)"
    return f"(abs({_approx_orientation(e, x, y)}) >= {_CANCELLATION_THRESHOLD} * abs({product}) OR {x} = {e}.x2 AND {y} = {e}.y2)"


def _approx_orientation(e: str, x: str, y: str) -> str:
    return f"(({e}.x2 - {e}.x1) * ({y} - {e}.y1) - ({e}.y2 - {e}.y1) * ({x} - {e}.x1))"


class Turns(NamedTuple):
    """Orientation of each endpoint of edges ``e`` and ``f`` relative to the other edge's line."""

    e_start: str
    e_end: str
    f_start: str
    f_end: str

    @staticmethod
    def array(e: str, f: str) -> str:
        """Return the four orientations as an array that ``Turns.listed`` can unpack."""
        probes = (
            f"struct({line}.x1, {line}.y1, {line}.x2, {line}.y2, {x} AS x, {y} AS y)"
            for line, x, y in _line_endpoint_pairs(e, f)
        )
        return f"transform(array({', '.join(probes)}), probe -> {orientation('probe', 'probe.x', 'probe.y')})"

    @staticmethod
    def compiled_array(e: str, f: str) -> str:
        """Like ``array``, but for use outside lambdas, where Spark codegen covers all but the exact fallback."""
        all_reliable = " AND ".join(
            _is_orientation_reliable(*probe) for probe in _line_endpoint_pairs(e, f)
        )
        approximations = ", ".join(
            _approx_orientation(*probe) for probe in _line_endpoint_pairs(e, f)
        )
        return f"IF({all_reliable}, array({approximations}), {Turns.array(e, f)})"

    @classmethod
    def listed(cls, array: str) -> "Turns":
        return cls(*(f"{array}[{i}]" for i in range(4)))

    @property
    def e_straddles(self) -> str:
        """-1 if the endpoints of ``e`` are on opposite sides of the line through ``f``, 0 if one is on it, else 1."""
        return f"signum({self.e_start}) * signum({self.e_end})"

    @property
    def f_straddles(self) -> str:
        return f"signum({self.f_start}) * signum({self.f_end})"


def _line_endpoint_pairs(e: str, f: str) -> list[tuple[str, str, str]]:
    return [
        (line, f"{edge}.x{n}", f"{edge}.y{n}")
        for edge, line in ((e, f), (f, e))
        for n in (1, 2)
    ]


def bounds(e: str) -> SqlBox:
    xs, ys = f"({e}.x1, {e}.x2)", f"({e}.y1, {e}.y2)"
    return SqlBox(f"least{xs}", f"least{ys}", f"greatest{xs}", f"greatest{ys}")


def has_length(e: str) -> str:
    return f"({e}.x1 != {e}.x2 OR {e}.y1 != {e}.y2)"


def bbox_intersects(e: str, box: SqlBox) -> str:
    """Test whether the edge's bounding box intersects ``box``."""
    return bounds(e).meets(box)


def intersects_box(e: str, box: SqlBox) -> str:
    xs = (box.min_x, box.min_x, box.max_x, box.max_x)
    ys = (box.min_y, box.max_y) * 2
    turns = f"zip_with(array({', '.join(xs)}), array({', '.join(ys)}), (at_x, at_y) -> {orientation(e, 'at_x', 'at_y')})"
    return f"({bbox_intersects(e, box)} AND {let('turns', turns, 'array_min(turns) <= 0D AND array_max(turns) >= 0D')})"


def intersects(e: str, f: str, turns: Turns | None = None) -> str:
    """Test whether the edges share at least one point. Pass ``turns`` to reuse precomputed orientations."""
    resolved_turns = turns or Turns.listed("turns")
    both_straddle = (
        f"{resolved_turns.e_straddles} <= 0D AND {resolved_turns.f_straddles} <= 0D"
    )
    return f"({bbox_intersects(e, bounds(f))} AND {both_straddle if turns else let('turns', Turns.array(e, f), both_straddle)})"


def crosses(e: str, f: str) -> str:
    """Test for a proper intersection: exactly one shared point, which is not an endpoint of either edge."""
    turns = Turns.listed("turns")
    both_straddle = f"{turns.e_straddles} < 0D AND {turns.f_straddles} < 0D"
    return f"({bbox_intersects(e, bounds(f))} AND {let('turns', Turns.array(e, f), both_straddle)})"


def _projection(e: str, x: str, y: str) -> str:
    return f"(({x} - {e}.x1) * ({e}.x2 - {e}.x1) + ({y} - {e}.y1) * ({e}.y2 - {e}.y1))"


def _euclidean_distance(x1: str, y1: str, x2: str, y2: str) -> str:
    return f"sqrt(({x2} - {x1}) * ({x2} - {x1}) + ({y2} - {y1}) * ({y2} - {y1}))"


def length(e: str) -> str:
    return _euclidean_distance(f"{e}.x1", f"{e}.y1", f"{e}.x2", f"{e}.y2")


def distance(e: str, x: str, y: str) -> str:
    """Return the minimum distance from a point to the edge."""
    start = (f"{e}.x1", f"{e}.y1")
    end = (f"{e}.x2", f"{e}.y2")
    return nested_if(
        (f"{_projection(e, x, y)} <= 0D", _euclidean_distance(x, y, *start)),
        (
            f"{_projection(e, x, y)} >= {_projection(e, *end)}",
            _euclidean_distance(x, y, *end),
        ),
        otherwise=f"try_divide(abs({_approx_orientation(e, x, y)}), {length(e)})",
    )


def locate(edges: str, x: str, y: str) -> str:
    """Return 1 if the point is inside by the even-odd rule, 0 if on an edge, and -1 if outside.

    Casts a ray towards +x and flips the sign at each crossing. ``edges`` only needs to include the edges
    whose y-range contains ``y``.
    """
    spans_y = f"(hit.y1 > {y}) != (hit.y2 > {y})"
    on_start_or_horizontal_edge = f"hit.y1 = {y} AND (hit.x1 = {x} OR (hit.y2 = {y} AND (hit.x1 < {x}) = ({x} < hit.x2)))"
    next_side = nested_if(
        (
            spans_y,
            f"side * signum({orientation('hit', x, y)}) * signum(hit.y1 - hit.y2)",
        ),
        (on_start_or_horizontal_edge, "0D"),
        otherwise="side",
    )
    return f"aggregate({edges}, -1D, (side, hit) -> {next_side})"


# When sweeping along an edge e from t = 0 to t = 1, a polygon's interior is immediately to the left, to the
# right, on both sides or on neither. Starting from "neither", each polygon edge f toggles:
#   - both sides at t = 0 if `crosses_start_ray`;
#   - both sides at `intersection_fraction` if `crosses_offset_path`;
#   - the right side at each end of its overlap with e if `is_collinear`.


def crosses_start_ray(e: str, f: str, turns: Turns) -> str:
    """Test whether ``f`` crosses a ray cast towards +x from the start of ``e``.

    The origin is symbolically perturbed: infinitesimally along ``e``, then by an even smaller amount to its left.
    """
    origin_below_start = f"({e}.y2 < {e}.y1 OR ({e}.y2 = {e}.y1 AND {e}.x2 < {e}.x1))"
    spans_ray = f"IF({origin_below_start}, ({f}.y1 >= {e}.y1) != ({f}.y2 >= {e}.y1), ({f}.y1 > {e}.y1) != ({f}.y2 > {e}.y1))"
    left_of_f = f"""CASE WHEN {turns.e_start} != 0D THEN {turns.e_start} WHEN {turns.e_end} != 0D THEN {turns.e_end}
        ELSE {alignment(e, f)} END > 0D"""
    return f"({spans_ray} AND ({left_of_f}) = ({f}.y2 > {f}.y1))"


def crosses_offset_path(turns: Turns) -> str:
    """Test whether ``f`` crosses a path offset infinitesimally to the left of ``e``, between the endpoints of ``e``."""
    return (
        f"(({turns.f_start} > 0D) != ({turns.f_end} > 0D) AND {turns.e_straddles} < 0D)"
    )


def is_collinear(turns: Turns) -> str:
    """Test whether ``f`` lies on the line through ``e``."""
    return f"({turns.f_start} = 0D AND {turns.f_end} = 0D)"


def alignment(e: str, f: str) -> str:
    """Return the dot product of the edge vectors: positive for the same direction, negative for opposite ones."""
    return f"(({f}.x2 - {f}.x1) * ({e}.x2 - {e}.x1) + ({f}.y2 - {f}.y1) * ({e}.y2 - {e}.y1))"


def fraction_at(e: str, x: str, y: str) -> str:
    """Return the parameter t of a point on the line through ``e``."""
    return f"try_divide({_projection(e, x, y)}, {_projection(e, f'{e}.x2', f'{e}.y2')})"


def interpolate_zero_crossing(start: str, end: str) -> str:
    """Return the parameter t where an orientation varying from ``start`` to ``end`` along an edge is 0."""
    return f"try_divide({start}, {start} - {end})"


def intersection_fraction(e: str, f: str, turns: Turns) -> str:
    """Return the parameter t where the line through ``f`` intersects ``e``.

    All edges that share an endpoint on ``e`` yield the same t.
    """
    return f"""CASE
        WHEN {turns.f_start} = 0D THEN {fraction_at(e, f"{f}.x1", f"{f}.y1")}
        WHEN {turns.f_end} = 0D THEN {fraction_at(e, f"{f}.x2", f"{f}.y2")}
        ELSE {interpolate_zero_crossing(turns.e_start, turns.e_end)} END"""


def side_events(e: str, edges: str) -> str:
    """Return the sweep events that a polygon's ``edges`` produce along ``e``, as ``array<struct<t, sides, along>>``.

    Over the events up to any t, the XOR of ``sides`` gives the sides the polygon covers, and the sum of
    ``along`` gives the number of its edges that overlap ``e``.
    """

    def build_events(
        condition: str, t: str, side_mask: int, collinear_delta: int
    ) -> str:
        event = (
            f"named_struct('t', {t}, 'sides', {side_mask}, 'along', {collinear_delta})"
        )
        return f"transform(filter(in_reach, cut -> {condition}), cut -> {event})"

    turns = Turns.listed("cut.turns")
    endpoint_fractions = (
        f"{fraction_at(e, 'cut.x1', 'cut.y1')}, {fraction_at(e, 'cut.x2', 'cut.y2')}"
    )
    events = f"""concat(
        {build_events(crosses_start_ray(e, "cut", turns), "0D", LEFT | RIGHT, 0)},
        {build_events(crosses_offset_path(turns), intersection_fraction(e, "cut", turns), LEFT | RIGHT, 0)},
        {build_events(is_collinear(turns), f"greatest(0D, least({endpoint_fractions}))", RIGHT, 1)},
        {build_events(is_collinear(turns), f"greatest(0D, {endpoint_fractions})", RIGHT, -1)})"""
    candidate_edges = f"filter({edges}, cut -> {bbox_intersects('cut', bounds(e).open_to_the_right())})"
    edge_with_turns = (
        f"struct(cut.x1, cut.y1, cut.x2, cut.y2, {Turns.array(e, 'cut')} AS turns)"
    )
    return let(
        "in_reach", f"transform({candidate_edges}, cut -> {edge_with_turns})", events
    )
