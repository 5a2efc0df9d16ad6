"""A per-row index that buckets a polygon's edges into horizontal strips.

A point-in-polygon test depends only on the edges that span the point's y coordinate. With this index, a join
checks only a few edges per candidate, whether the polygon has twenty vertices or fifty thousand.

The index is a ``struct<base, scale, strips>``. Coordinate ``y`` maps to strip ``floor((y - base) * scale)``,
and each edge is stored in every strip from its ``lowest`` to its ``highest``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr

from gridwright.functions.edges import from_rings
from gridwright.functions.sql_text import let
from gridwright.plans.shaping import with_pinned_columns

# Polygons with at most this many vertices use a single strip.
SINGLE_STRIP_VERTICES = 9
# Strip height is twice the mean vertical extent of an edge, so each edge is stored about 1.5 times.
RISES_PER_STRIP = 2
MIN_STRIPS_PER_BAND = 12
# The edge ID (field ``no``), expressed with the lambda variables of ``from_rings``.
EDGE_ID_SQL = "shiftleft(bigint(r), 32) + i"


def strip_index(rings: str = "rings") -> Column:
    return expr(strip_index_sql(rings))


def strip_index_sql(rings: str) -> str:
    edges = from_rings(
        rings,
        no=EDGE_ID_SQL,
        lowest=_strip_number("frame", "least(ring[i].y, v.y)"),
        highest=_strip_number("frame", "greatest(ring[i].y, v.y)"),
    )
    strips = let(
        "listed",
        edges,
        f"IF(frame.scale = 0D, array(listed), {_bucket_into_strips('listed')})",
    )
    index = (
        f"named_struct('base', frame.base, 'scale', frame.scale, 'strips', {strips})"
    )
    return let(
        "frame", let("heights", f"flatten({rings}).y", _strip_scaling("heights")), index
    )


def strip_at(index: str, y: str) -> Column:
    """Return the candidate edges at coordinate ``y``.

    This is a plain lookup, so it is compiled into the preceding join and the full index is never copied.
    """
    return expr(f"{index}.strips[{_clamped_strip_number(index, y)}]")


def with_edges_between(
    df: DataFrame, min_y: str, max_y: str, **indexes: str
) -> DataFrame:
    """Replace each named index with its deduplicated candidate edges between ``min_y`` and ``max_y``."""
    slice_cols, edge_cols = {}, {}
    for name, index in indexes.items():
        slice_cols[f"{name}_strips"] = expr(_strips_between(index, min_y, max_y))
        slice_cols[f"{name}_from"] = expr(_clamped_strip_number(index, min_y))
        deduplicated = (
            f"IF(nth = 0, strip, filter(strip, e -> e.lowest = {name}_from + nth))"
        )
        edge_cols[name] = expr(
            f"flatten(transform({name}_strips, (strip, nth) -> {deduplicated}))"
        )
    return with_pinned_columns(
        with_pinned_columns(df, **slice_cols).drop(*indexes.values()), **edge_cols
    ).drop(*slice_cols)


def explode_edges_between(
    df: DataFrame, index: str, min_y: str, max_y: str, output_col: str
) -> DataFrame:
    """Like ``with_edges_between``, but return one row per edge. This variant runs entirely in generated code."""
    return (
        df.withColumn("_first", expr(_clamped_strip_number(index, min_y)))
        .selectExpr(
            "*", f"posexplode({_strips_between(index, min_y, max_y)}) AS (_nth, _strip)"
        )
        .withColumn(output_col, explode("_strip"))
        .filter(f"_nth = 0 OR {output_col}.lowest = _first + _nth")
        .drop("_first", "_nth", "_strip")
    )


def _strip_scaling(ys: str) -> str:
    y_deltas = (
        f"transform(slice({ys}, 2, size({ys})), (next, i) -> abs(next - {ys}[i]))"
    )
    total_dy = (
        f"greatest(aggregate({y_deltas}, 0D, (total, rise) -> total + rise), 1E-100)"
    )
    scale = f"IF(size({ys}) > {SINGLE_STRIP_VERTICES}, size({ys}) / ({RISES_PER_STRIP} * {total_dy}), 0D)"
    return f"named_struct('base', array_min({ys}), 'scale', {scale})"


def _strip_number(scaling: str, y: str) -> str:
    return f"floor(({y} - {scaling}.base) * {scaling}.scale)"


def _clamped_strip_number(index: str, y: str) -> str:
    return (
        f"int(least(greatest({_strip_number(index, y)}, 0), size({index}.strips) - 1))"
    )


def _strips_between(index: str, min_y: str, max_y: str) -> str:
    first = _clamped_strip_number(index, min_y)
    last = _clamped_strip_number(index, max_y)
    return f"slice({index}.strips, {first} + 1, greatest({last} - {first} + 1, 0))"


def _bucket_into_strips(edges: str) -> str:
    """Bucket edges into bands of strips, then into strips, to avoid scanning all edges for each strip."""
    band_edges = f"filter({edges}, e -> e.lowest < band + width AND e.highest >= band)"
    band_strips = """transform(sequence(band, least(band + width - 1, top)), s ->
        filter(in_band, e -> e.lowest <= s AND e.highest >= s))"""
    bands = f"flatten(transform(sequence(0L, top, width), band -> {let('in_band', band_edges, band_strips)}))"
    width = f"greatest(ceil(sqrt(top)), {MIN_STRIPS_PER_BAND})"
    return let("top", f"array_max({edges}.highest)", let("width", width, bands))
