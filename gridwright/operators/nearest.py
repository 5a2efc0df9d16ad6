"""k-nearest-neighbour (kNN) search for the shapes closest to a query point."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, posexplode

from gridwright.functions.numbers import constant_array
from gridwright.functions.polygons import polygon_distance
from gridwright.functions.shapes import (
    as_array,
    box_distance,
    boxes_intersect,
    point_distance,
)
from gridwright.functions.sql_text import SqlBox, sql_double
from gridwright.geometry import Box, Kind, Point, get_centre, infer_shape_kind
from gridwright.plans.ordering import top_per_group, top_rows
from gridwright.plans.shaping import with_pinned_columns

# Round before ranking: floating-point error in the distance to a shared boundary depends on ring orientation.
POLYGON_TIE_DECIMALS = 10
# Distance expressions are unrolled for up to this many sites so that Spark compiles them; longer lists use a loop.
SMALL_SITE_LIMIT = 32


def shape_distance(kind: Kind, x: str, y: str) -> Column:
    """Return the distance from a position, given as SQL expressions, to the nearest point of each row's shape."""
    if kind == "polygons":
        return polygon_distance("rings", SqlBox.columns(), x, y)
    point = Point(expr(x), expr(y))
    if kind == "boxes":
        return box_distance(Box.columns(), point)
    centre_distance = point_distance(Point.columns(), point)
    return (
        greatest(centre_distance - col("radius"), lit(0.0))
        if kind == "circles"
        else centre_distance
    )


def nearest(layer: DataFrame, point: Point, k: int, id_column: str) -> DataFrame:
    """Return the ``k`` nearest shapes with their rank (``place``) and ``dist``, breaking ties by lowest id.

    Polygons are pruned by bounding box before exact distances are computed. The search radius is the
    ``k``-th smallest distance to a polygon's first vertex.
    """
    if infer_shape_kind(layer) == "polygons":
        first_vertex = col("rings")[0][0]
        vertex_distances = layer.select(
            point_distance(Point(first_vertex["x"], first_vertex["y"]), point).alias(
                "dist"
            )
        )
        [search_radius] = (
            vertex_distances.orderBy("dist").limit(k).agg(F.max("dist")).first()
        )
        layer = layer.filter(
            boxes_intersect(Box.columns(), search_bounds(point, search_radius or 0.0))
        )
    return top_rows(with_distance(layer, point), k, [distance_order(layer), id_column])


def nearest_per_point(
    layer: DataFrame, points: Sequence[Point], k: int, id_column: str
) -> DataFrame:
    """Find the ``k`` nearest shapes for each point in a short list, in a single scan.

    ``query_no`` is the point's index in the list. Use a join for large numbers of points.
    """
    pairs = layer.select("*", posexplode(as_array(points)).alias("query_no", "_query"))
    pairs = pairs.withColumn(
        "dist", shape_distance(infer_shape_kind(layer), "_query.x", "_query.y")
    ).drop("_query")
    return top_per_group(pairs, ["query_no"], k, [distance_order(layer), id_column])


def with_distance(layer: DataFrame, point: Point) -> DataFrame:
    return with_pinned_columns(
        layer, dist=shape_distance(infer_shape_kind(layer), *map(sql_double, point))
    )


def distance_order(layer: DataFrame) -> Column:
    """Return the sort key for ranking by ``dist``."""
    return (
        F.round("dist", POLYGON_TIE_DECIMALS)
        if infer_shape_kind(layer) == "polygons"
        else col("dist")
    )


def search_bounds(point: Point, reach: float) -> Box:
    """Return a box that intersects every shape within distance ``reach`` of the point, padded to include ties."""
    return Box(*point, *point).grown(reach * (1 + 1e-9) + 1e-9)


def with_nearest_site(layer: DataFrame, sites: Sequence[Point]) -> DataFrame:
    """Add the index (``site``) and coordinates (``site_x, site_y``) of the site nearest to each shape's centre.

    Intended for a short list of sites. Ties are broken by lowest index.
    """
    centre = get_centre(layer)
    xs, ys = (constant_array(axis, "double") for axis in zip(*sites))
    distance_template = "(_x - {0}) * (_x - {0}) + (_y - {1}) * (_y - {1})"
    if len(sites) <= SMALL_SITE_LIMIT:
        squared_distances = f"array({', '.join(distance_template.format(*map(sql_double, site)) for site in sites)})"
    else:
        squared_distances = (
            f"zip_with(_xs, _ys, (sx, sy) -> {distance_template.format('sx', 'sy')})"
        )
    temp_columns = {
        "_x": coalesce(centre.x, lit(0.0)),
        "_y": coalesce(centre.y, lit(0.0)),
        "_xs": xs,
        "_ys": ys,
    }
    return (
        layer.withColumns(temp_columns)
        .selectExpr("*", f"{squared_distances} AS _squares")
        .selectExpr(
            "*", "int(array_position(_squares, array_min(_squares))) - 1 AS site"
        )
        .selectExpr("*", "_xs[site] AS site_x", "_ys[site] AS site_y")
        .drop(*temp_columns, "_squares")
    )
