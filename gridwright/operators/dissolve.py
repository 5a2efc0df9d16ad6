"""Polygon union, computed as pieces: connected components of polygons that touch.

1. Polygons are deduplicated. Dense groups of distinct polygons are merged iteratively in small batches,
   which removes interior edges before they have to be compared with each other.
2. One self-join matches chunks of edges with nearby polygons. The resulting events (see ``outlines``)
   identify both which polygons touch and where their edges are covered.
3. An isolated simple polygon is already a piece. All other polygons are split into segments.

Area and length are summed over segments. A piece's segments are collected only if ``rings`` is selected,
since they must then fit in one row. Predicates are exact, but edge intersection points are rounded to
doubles, and later merges use the rounded values. Ids must be integers.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from gridwright.functions import edges as edge
from gridwright.functions import polygons, strips
from gridwright.geometry import BOUNDS
from gridwright.operators import outlines
from gridwright.operators.cell_join import WINDOW_BOUNDS, JoinProfile, bounds_join
from gridwright.operators.components import connected_components
from gridwright.operators.layers import distinct_shapes
from gridwright.plans.checkpoints import materialize, materialize_measured
from gridwright.plans.limits import shuffle_partitions, task_rows
from gridwright.plans.shaping import (
    with_pinned_columns,
    create_local_table,
    repartition_for_parallelism,
)
from gridwright.plans.skew import LookupTable

# More than CROWD similar-sized polygons in a cell of that size form a dense group, merged in batches of about TEAM.
CROWD, TEAM = 24, 8
EDGES_PER_RUN = 64


def covered_area(layer: DataFrame, id_column: str, by: Sequence[str]) -> DataFrame:
    """Return ``n_polygons`` and the ``area`` of their union, without collecting any outlines.

    The result has one row per value of ``by``, plus a row flagged ``overall`` for the whole layer.
    """
    scoped = layer.withColumn("overall", explode(lit([False, True])))
    scoped = scoped.withColumns({name: when(~col("overall"), col(name)) for name in by})
    pieces = _union(scoped, id_column, ["overall", *by]).select(
        "_group.*", "n_polygons", "area"
    )
    zero_row = create_local_table(
        layer.sparkSession,
        [(True, 0, 0.0)],
        "overall boolean, n_polygons bigint, area double",
    )
    grouped = pieces.unionByName(zero_row, allowMissingColumns=True).groupBy(
        "overall", *by
    )
    return grouped.agg(
        F.sum("n_polygons").alias("n_polygons"), F.sum("area").alias("area")
    )


def dissolve(layer: DataFrame, id_column: str, by: Sequence[str] = ()) -> DataFrame:
    """Merge the polygons per value of ``by``, returning ``n_polygons``, ``area``, ``outline_length`` and ``rings``."""
    totals = [
        F.sum(name).alias(name) for name in ("n_polygons", "area", "outline_length")
    ]
    rings = flatten(
        sort_array(collect_list(struct("piece_id", "rings")))["rings"]
    ).alias("rings")
    return (
        _union(layer, id_column, by)
        .groupBy("_group")
        .agg(*totals, rings)
        .select("_group.*", "*")
        .drop("_group")
    )


def connected_pieces(layer: DataFrame, id_column: str) -> DataFrame:
    """Dissolve the whole layer into one row per connected set of polygons, identified by its lowest id."""
    return _union(layer, id_column, ()).drop("_group")


def _union(layer: DataFrame, id_column: str, by: Sequence[str]) -> DataFrame:
    # Wrap the grouping columns in a struct to make the join key null-safe.
    grouped = layer.withColumns(
        {"_group": struct(*by), "piece_id": col(id_column).cast("bigint")}
    )
    return _pieces(
        _merge_dense_groups(
            materialize(
                distinct_shapes(grouped, "piece_id", "n_polygons", within=["_group"])
            )
        )
    )


def _merge_dense_groups(shapes: DataFrame) -> DataFrame:
    """Merge dense groups into fewer polygons with the same union, repeating while the groups shrink enough."""
    size = F.pow(2, floor(log2(expr("greatest(max_x - min_x, max_y - min_y)"))))
    # A single-point ring has no segments, so a merge would drop it.
    has_point_ring = expr(
        "exists(rings, ring -> forall(ring, corner -> corner = ring[0]))"
    )
    cell = when(
        ~has_point_ring,
        xxhash64(
            "_group", size, floor(col("min_x") / size), floor(col("min_y") / size)
        ),
    )
    sparse_parts, previous_count = [], math.inf
    while True:
        keyed = with_pinned_columns(shapes, _spot=cell)
        dense_cells = (
            keyed.groupBy("_spot")
            .count()
            .filter(f"_spot IS NOT NULL AND count > {CROWD}")
        )
        dense_cells = LookupTable(dense_cells, ["_spot"], crowded=F.sum("count"))
        if not 0 < (dense_cells.measured["crowded"] or 0) < 0.75 * previous_count:
            return reduce(DataFrame.unionByName, sparse_parts, shapes)
        previous_count = dense_cells.measured["crowded"]
        joined = dense_cells.attach_to(keyed)
        sparse_parts.append(joined.filter("count IS NULL").select(*shapes.columns))
        batch_key = expr(
            f"struct(_group, _spot, pmod(xxhash64(piece_id), ceil(count / {TEAM})))"
        )
        merged = _pieces(
            joined.filter("count IS NOT NULL").withColumn("_group", batch_key),
            keep_lines=True,
        )
        merged = merged.select("_group._group", "piece_id", "n_polygons", "rings")
        shapes = materialize(merged.withColumns(polygons.polygon_bounds()._asdict()))


def _pieces(shapes: DataFrame, keep_lines: bool = False) -> DataFrame:
    """Return one row per connected set of shapes in each group.

    With ``keep_lines``, zero-area parts are kept as degenerate rings.
    """
    edges = expr(edge.from_rings("rings", no=strips.EDGE_ID_SQL))
    shapes = repartition_for_parallelism(shapes).withColumns(
        {"_shape": monotonically_increasing_id(), "edges": edges}
    )
    shapes = shapes.withColumns(
        {
            "edge_index": strips.strip_index(),
            "winding": polygons.simple_ring_orientation(),
        }
    )
    shapes, metrics = materialize_measured(shapes, most_edges=F.max(F.size("edges")))
    events = _events(shapes, metrics["most_edges"] or 0)
    touching_pairs = (
        events.filter(
            f"_shape != other AND cause IN ({outlines.TOUCHES}, {outlines.ENCLOSES})"
        )
        .groupBy("_shape", "other")
        # Even if no edges touch, a polygon contains a vertex when an odd number of its edges enclose it (even-odd rule).
        .agg(
            expr(
                f"any(cause = {outlines.TOUCHES}) OR bit_xor(xxhash64(edge)) != 0"
            ).alias("touch")
        )
        .filter("touch")
        .drop("touch")
    )
    links = touching_pairs.union(
        shapes.filter("winding = 0").select("_shape", "_shape")
    )
    origins = shapes.selectExpr("_shape AS component", "min_x AS origin")
    components = LookupTable(
        connected_components(links)
        .toDF("_shape", "component")
        .join(origins, "component"),
        ["_shape"],
    )

    members = components.attach_to(shapes, "inner")
    passthrough_columns = ["component", "origin"]
    self_events = outlines.self_edge_events(
        members.filter("winding != 0"), passthrough_columns
    )
    all_events = (
        components.attach_to(events, "inner").drop("cause").unionByName(self_events)
    )
    segments = outlines.sweep(
        all_events, passthrough_columns, lambda coverage: coverage != 0
    )
    start, end = (f"struct(segment.x{n} AS x, segment.y{n} AS y)" for n in (1, 2))
    line = f"IF(bounds OR NOT {keep_lines}, NULL, array({start}, {end}, {end}, {start})) AS line"
    merged = (
        segments.selectExpr(
            *passthrough_columns, "IF(bounds, segment, NULL) AS segment", line
        )
        .unionByName(
            members.select("component", "_group", "piece_id", "n_polygons"),
            allowMissingColumns=True,
        )
        .groupBy("component")
        .agg(
            any_value("_group", ignoreNulls=True).alias("_group"),
            F.min("piece_id").alias("piece_id"),
            F.sum("n_polygons").alias("n_polygons"),
            *outlines.outline_aggregates(),
            collect_list("line").alias("lines"),
        )
    )
    merged = (
        merged.withColumn("rings", concat("rings", "lines")) if keep_lines else merged
    )
    return merged.drop("component", "lines").unionByName(
        _as_pieces(components.attach_to(shapes, "left_anti"))
    )


def _events(shapes: DataFrame, most_edges: int) -> DataFrame:
    """Compute edge events between the shapes of each group, and between each non-simple shape and itself.

    Polygons with very many edges are replicated, and each replica joins a subset of the edge chunks in its own task.
    """
    offsets = f"sequence(1, size(edges), {EDGES_PER_RUN})"
    chunk_sql = f"explode(transform({offsets}, start -> slice(edges, start, {EDGES_PER_RUN}))) AS run"
    bounds = {
        name: expr(f"array_{name[:3]}(run.{name[-1]}1 || run.{name[-1]}2)")
        for name in BOUNDS
    }
    chunks = with_pinned_columns(
        shapes.selectExpr("_group", "_shape", "winding", chunk_sql), **bounds
    )
    windows = shapes.selectExpr(
        "_group", "_shape AS other", "edge_index", "size(edges) AS n_edges", *BOUNDS
    )
    profile, pair_filter = JoinProfile.measure(chunks, windows), expr(
        "_shape != other OR winding = 0"
    )
    edges_per_replica = task_rows(shapes.sparkSession) // EDGES_PER_RUN + EDGES_PER_RUN
    if most_edges > edges_per_replica:
        n_replicas = f"ceil(n_edges / {edges_per_replica})"
        n_partitions = shuffle_partitions(shapes.sparkSession)
        windows = windows.selectExpr(
            "*", f"explode(sequence(0, {n_replicas} - 1)) AS copy"
        )
        windows = windows.repartition(n_partitions, "other", "copy")
        chunks = chunks.repartition(n_partitions, *BOUNDS)
        pair_filter &= expr(f"pmod(hash(run[0]), {n_replicas}) = copy")

    def extract_events(pairs: DataFrame) -> DataFrame:
        edges = pairs.filter(pair_filter).withColumn("e", explode("run"))
        return outlines.side_events(
            edges.filter(edge.bbox_intersects("e", WINDOW_BOUNDS)), "edge_index"
        )

    return materialize(
        bounds_join(chunks, windows, ["_group"], extract_events, profile)
    )


def _as_pieces(simple_polygons: DataFrame) -> DataFrame:
    trapezoid_area = "((e.x1 - min_x) + (e.x2 - min_x)) / 2 * (e.y2 - e.y1)"
    return simple_polygons.selectExpr(
        "_group",
        "piece_id",
        "n_polygons",
        f"abs(aggregate(edges, 0D, (total, e) -> total + {trapezoid_area})) AS area",
        f"aggregate(edges, 0D, (total, e) -> total + {edge.length('e')}) AS outline_length",
        "IF(winding > 0, rings, array(reverse(rings[0]))) AS rings",
    )
