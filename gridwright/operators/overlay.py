"""Polygon overlay: the intersection of two polygon layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, expr, flatten, try_divide

from gridwright.functions import edges as edge
from gridwright.functions import strips
from gridwright.geometry import BOUNDS
from gridwright.operators import outlines
from gridwright.operators.cell_join import OBJECT_BOUNDS
from gridwright.operators.dissolve import dissolve
from gridwright.operators.joins import index_polygons, relate_polygons
from gridwright.plans.checkpoints import materialize_measured
from gridwright.plans.limits import task_rows
from gridwright.plans.skew import LookupTable

_PAIR_KEY = ["_id", "_zone"]


def overlay(
    shapes: DataFrame, zones: DataFrame, shape_id: str, zone_id: str
) -> DataFrame:
    """Intersect polygons with zones, returning both ids, ``area``, ``share`` of the polygon's area and ``rings``.

    Pairs with no overlapping area are omitted. Edge-level intersection runs only for polygons that cross a zone
    boundary. Ids must be unique integers.
    """
    shapes = shapes.select(col(shape_id).alias("_id"), "rings", *BOUNDS)
    indexed_zones = index_polygons(
        zones.select(col(zone_id).alias("_zone"), "rings", *BOUNDS)
    )
    pairs = relate_polygons(shapes, indexed_zones, "meets", flags=["contains"])
    pairs, metrics = materialize_measured(
        pairs.selectExpr(
            *_PAIR_KEY, "contains", "IF(contains, NULL, rings) AS rings", *BOUNDS
        ),
        n_edges=F.sum(array_size(flatten("rings"))),
    )
    clipped = _intersect_pairs(
        pairs.filter("NOT contains"), metrics["n_edges"] or 0, indexed_zones
    )
    intersections = clipped.unionByName(
        pairs.filter("contains").select(*_PAIR_KEY), allowMissingColumns=True
    )
    dissolved = dissolve(shapes, "_id", ["_id"]).selectExpr(
        "_id", "area AS whole_area", "rings AS whole_rings"
    )
    return intersections.join(dissolved.filter("whole_area > 0"), "_id").select(
        col("_zone").alias(zone_id),
        col("_id").alias(shape_id),
        coalesce("area", "whole_area").alias("area"),
        try_divide(coalesce("area", "whole_area"), col("whole_area")).alias("share"),
        coalesce("rings", "whole_rings").alias("rings"),
    )


def _intersect_pairs(pairs: DataFrame, n_edges: int, zones: DataFrame) -> DataFrame:
    """Intersect each polygon (shape 0) with its zone (shape 1) by testing the edges of each against both shapes.

    Each edge produces several sweep events to sort, so the partition count scales with the polygons' ``n_edges``
    plus the zones' edge count. Events are repartitioned by edge; otherwise all events for a zone would stay in
    the task that joined it.
    """
    spark = pairs.sparkSession
    zone_indexes = zones.selectExpr("_zone", "edge_index AS zone_index")
    zone_lookup = LookupTable(
        zone_indexes, ["_zone"], n_edges=F.sum(array_size(flatten("zone_index.strips")))
    )
    total_edges = n_edges + (zone_lookup.measured["n_edges"] or 0)
    n_tasks = max(
        total_edges // task_rows(spark) + 1, spark.sparkContext.defaultParallelism
    )
    joined = zone_lookup.attach_to(index_polygons(pairs), "inner", n_tasks)
    stacked = joined.selectExpr(
        "*", "stack(4, 0, 0, 0, 1, 1, 0, 1, 1) AS (_shape, other)"
    )
    edges = strips.explode_edges_between(
        stacked, "IF(_shape = 0, edge_index, zone_index)", "min_y", "max_y", "e"
    )
    edges = edges.filter(edge.bbox_intersects("e", OBJECT_BOUNDS)).withColumn(
        "origin", col("min_x")
    )
    passthrough_columns = [*_PAIR_KEY, "origin"]
    both_shapes_hash = expr("xxhash64(0) ^ xxhash64(1)")
    events = outlines.side_events(
        edges, "IF(other = 0, edge_index, zone_index)", passthrough_columns
    )
    events = events.repartition(n_tasks, *_PAIR_KEY, "_shape", "edge")
    segments = outlines.sweep(
        events,
        passthrough_columns,
        lambda coverage_hash: coverage_hash == both_shapes_hash,
    )
    return (
        segments.filter("bounds")
        .repartition(n_tasks, *_PAIR_KEY)
        .groupBy(*_PAIR_KEY)
        .agg(*outlines.outline_aggregates())
    )
