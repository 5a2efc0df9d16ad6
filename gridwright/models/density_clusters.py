"""Grid-based DBSCAN that avoids enumerating all neighbour pairs (after Gunawan 2013, and Gan and Tao, SIGMOD 2015).

Cells are small enough that all points in a cell are neighbours. A dense cell (at least ``min_points`` points)
therefore contains only core points and acts as a single graph node. Neighbours are enumerated only for
positions in sparse cells, which have few points each, so a hotspot takes linear work. Where two dense cells
are borderline neighbours, the points of one are queried against a search tree built on the other.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    least,
    lit,
    max_by,
    min_by,
    rint,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gridwright.functions.shapes import box_distance, extent_aggregates, point_distance
from gridwright.functions.sql_text import sql_double
from gridwright.geometry import POSITION, Box, Point, get_bounds
from gridwright.kernels.block_search import RESULT_SCHEMA, search_block
from gridwright.operators.cell_join import bounds_join
from gridwright.operators.components import with_component
from gridwright.operators.joins import distance_join
from gridwright.plans.checkpoints import materialize, materialize_counted
from gridwright.plans.limits import task_rows
from gridwright.plans.skew import LookupTable, join_lookup

_CELLS_PER_RADIUS = 1.5


def find_clusters(
    points: DataFrame, id_column: str, radius: float, min_points: int
) -> DataFrame:
    """Add ``kind`` and ``cluster_id`` to every point.

    A core point has at least ``min_points`` points closer than ``radius``, itself included. Connected core
    points form a cluster, identified by its lowest core id. A border point neighbours a core point and takes
    the lowest neighbouring cluster id. All other points are noise.
    """
    positions = _positions_with_nodes(points, id_column, radius, min_points)
    dense = positions.where("dense").select("node", *POSITION)
    sparse = _sparse_nodes(positions, radius, min_points)

    dense_cores = dense.selectExpr("node", "true AS dense").distinct()
    cores = dense_cores.union(sparse.where("core").selectExpr("sparse_node", "false"))
    # Links between sparse cores appear in both directions, so keep only one.
    links = (
        sparse.where("core")
        .select("sparse_node", explode("near").alias("node"))
        .join(cores, "node")
        .where("dense OR node < sparse_node")
        .select("sparse_node", "node")
        .union(_dense_links(dense, radius))
    )
    cores = materialize(
        with_component(cores.select("node"), "node", links, "cluster_id")
    )

    borders = (
        sparse.where("NOT core")
        .select("sparse_node", explode("near").alias("node"))
        .join(cores, "node")
        .groupBy("sparse_node")
        .agg(F.min("cluster_id"), lit("border"))
    )
    nodes = cores.withColumn("kind", lit("core")).union(borders)
    labels = join_lookup(
        positions.select("node", *POSITION), nodes, ["node"], "inner"
    ).drop("node")
    labelled = join_lookup(points, labels, POSITION).fillna({"kind": "noise"})
    return labelled.select(*points.columns, "kind", "cluster_id")


def _positions_with_nodes(
    points: DataFrame, id_column: str, radius: float, min_points: int
) -> DataFrame:
    """Return each distinct position with its point count ``n`` and its graph ``node``.

    The node is the lowest id at that position, or the lowest id in the cell if the cell is ``dense``.
    """
    cell_columns = {
        f"_c{axis}": rint(col(axis) * (_CELLS_PER_RADIUS / radius)) for axis in POSITION
    }
    positions = (
        points.groupBy(*POSITION)
        .agg(F.min(id_column).cast("bigint").alias("id"), count("*").alias("n"))
        .withColumns(cell_columns)
    )
    dense_cells = (
        points.withColumns(cell_columns)
        .groupBy(*cell_columns)
        .agg(F.min(id_column).alias("leader"), count("*").alias("load"))
        .where(col("load") >= min_points)
    )
    joined = join_lookup(positions, dense_cells, list(cell_columns))
    return materialize(
        joined.selectExpr(
            *POSITION,
            "n",
            "coalesce(leader, id) AS node",
            "leader IS NOT NULL AS dense",
        )
    )


def _sparse_nodes(positions: DataFrame, radius: float, min_points: int) -> DataFrame:
    """Return each ``sparse_node`` with a ``core`` flag and its neighbouring nodes in ``near``.

    The array stays small: a point's neighbours span at most 25 cells, each holding either one dense node
    or fewer than ``min_points`` sparse nodes.
    """
    centres = positions.where("NOT dense").select(
        col("node").alias("sparse_node"), *POSITION
    )
    neighbours = distance_join(positions, centres, radius).groupBy("sparse_node")
    return materialize(
        neighbours.agg(
            (F.sum("n") >= min_points).alias("core"), collect_set("node").alias("near")
        )
    )


def _dense_links(dense: DataFrame, radius: float) -> DataFrame:
    """Return the pairs of dense cells whose closest points are less than ``radius`` apart.

    Each point is first compared with the four extreme points of each nearby cell. This resolves nearly
    all cell pairs; a full cell search runs only for the candidate points of the remaining pairs.
    """
    pair_keys = ["node", "w_node"]
    box, point = Box.columns("box."), Point.columns()
    position = struct(*POSITION)
    extreme_points = {
        "west": min_by(position, "x"),
        "east": max_by(position, "x"),
        "south": min_by(position, "y"),
        "north": max_by(position, "y"),
    }
    extent = struct(*extent_aggregates(get_bounds(dense)))
    cells = (
        dense.groupBy("node")
        .agg(extent, *extreme_points.values())
        .toDF("node", "box", *extreme_points)
    )

    within_radius = (
        least(
            *(
                point_distance(point, Point.columns(f"{side}."))
                for side in extreme_points
            )
        )
        < radius
    )
    candidates = materialize(
        bounds_join(dense, materialize(cells.withColumns(box.grown(radius)._asdict())))
        .where((col("node") < col("w_node")) & (box_distance(box, point) < radius))
        .select(*pair_keys, *POSITION, within_radius.alias("touches"))
    )
    links = candidates.where("touches").select(pair_keys).distinct()
    unresolved, n_unresolved = materialize_counted(
        candidates.where("NOT touches").join(links, pair_keys, "left_anti")
    )
    return (
        links.union(_resolve_candidate_links(unresolved, dense, radius))
        if n_unresolved
        else links
    )


def _resolve_candidate_links(
    candidates: DataFrame, dense: DataFrame, radius: float
) -> DataFrame:
    """Return links for the candidate points that have a neighbour in their target cell ``w_node``.

    Groups too large for one task are split into tiles, and every pair of tiles is searched.
    """
    queries = candidates.selectExpr(
        "w_node AS target", "node AS query", *POSITION, f"{sql_double(radius)} AS reach"
    )
    targets = dense.withColumnRenamed("node", "target").withColumns(
        get_bounds(dense)._asdict()
    )
    n_tiles = ceil(count("*") / task_rows(dense.sparkSession))
    query_tiles = queries.groupBy("target").agg(n_tiles.alias("query_tiles"))
    tiles = LookupTable(
        targets.groupBy("target")
        .agg(n_tiles.alias("target_tiles"))
        .join(query_tiles, "target"),
        ["target"],
    )

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
        # Both sides share a lineage, so re-alias the columns to avoid ambiguous references in Spark.
        tiled = tiles.attach_to(df, "inner").selectExpr(
            *(f"{name} AS {name}" for name in df.columns),
            f"pmod(xxhash64(x, y), {side}_tiles) AS {side}_tile",
            f"explode(sequence(0, {other_side}_tiles - 1)) AS {other_side}_tile",
        )
        return tiled.groupBy("target", "query_tile", "target_tile")

    def find_nearest(query_points: pa.Table, target_points: pa.Table) -> pa.Table:
        return search_block(
            query_points, target_points, k=1, slack=0.0, directory=None, stretch=1.0
        )

    cogrouped = group_by_tile(queries, "query", "target").cogroup(
        group_by_tile(targets, "target", "query")
    )
    nearest = cogrouped.applyInArrow(find_nearest, from_arrow_schema(RESULT_SCHEMA))
    return nearest.where(col("near") < radius).select("query", "target").distinct()
