"""k-nearest-neighbour (kNN) join from query points to target shapes, with no distance limit.

Targets are partitioned into blocks of similar row count. Each query first searches the block that
contains it, which yields candidates and a search radius (``reach``). It is then routed to the few other
blocks within that radius, found in a small spatial index of block extents. Redundant duplicate targets
are dropped beforehand, and blocks with many queries are replicated across several tasks.
"""

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gridwright.functions.numbers import constant_array
from gridwright.functions.shapes import extent_aggregates
from gridwright.geometry import (
    BOUNDS,
    POSITION,
    Box,
    get_bounds,
    infer_shape_kind,
    shape_columns,
)
from gridwright.kernels import box_tree
from gridwright.kernels.block_search import RESULT_SCHEMA, search_block
from gridwright.operators.blocks import MedianCuts, split_oversized_blocks
from gridwright.operators.layers import distinct_shapes
from gridwright.operators.nearest import shape_distance
from gridwright.plans.checkpoints import materialize, materialize_counted
from gridwright.plans.limits import task_rows
from gridwright.plans.ordering import top_per_group
from gridwright.plans.shaping import create_local_table
from gridwright.plans.skew import join_lookup


def nearest_join(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    query_id: str,
    target_id: str,
    stretch: float = 1.0,
) -> DataFrame:
    """Return the ``k`` points or boxes nearest to each query point, with their rank (``place``) and ``dist``.

    Both ids must be unique integers. Ties are broken by lowest id. A ``stretch`` above 1 makes the search
    approximate: fewer queries are routed to other blocks, and each distance is at most ``stretch`` times
    the exact distance at the same rank.
    """
    if infer_shape_kind(targets) not in ("points", "boxes"):
        raise ValueError(
            "targets must be points or boxes; use snap_to_nearest for other shapes"
        )
    eligible_targets = top_per_group(
        targets.select(target_id, *shape_columns(targets)),
        shape_columns(targets),
        k,
        [target_id],
    )
    candidates = _find_candidates(
        queries, eligible_targets, k, query_id, target_id, 0.0, stretch
    )
    rank = row_number().over(Window.partitionBy("query").orderBy("near", "target"))
    ranked = candidates.select("query", rank.alias("place"), "target", "near").where(
        col("place") <= k
    )
    return ranked.toDF(query_id, "place", target_id, "dist")


def snap_to_nearest(
    queries: DataFrame,
    targets: DataFrame,
    query_id: str,
    target_id: str,
    tolerance: float = 1e-12,
) -> DataFrame:
    """Return the id and ``dist`` of the nearest shape of any kind for each query point.

    Shapes within ``tolerance`` of the minimum distance are tied, and the lowest id is returned.
    Both columns are null if there are no targets.
    """
    distinct_targets = materialize(distinct_shapes(targets, target_id).drop("n_copies"))
    candidates = _find_candidates(
        queries, distinct_targets, 1, query_id, target_id, 2 * tolerance, 1.0
    )
    pairs = join_lookup(
        candidates.drop("near").toDF(query_id, "_x", "_y", target_id),
        distinct_targets,
        [target_id],
        "inner",
    )
    distances = pairs.select(
        query_id,
        target_id,
        shape_distance(infer_shape_kind(distinct_targets), "_x", "_y").alias("dist"),
    )
    with_all_queries = distances.unionByName(
        queries.select(query_id), allowMissingColumns=True
    )
    flagged = with_all_queries.withColumn(
        "_tied",
        col("dist") <= F.min("dist").over(Window.partitionBy(query_id)) + tolerance,
    )
    return flagged.groupBy(query_id).agg(
        F.min(when(col("_tied"), col(target_id))).alias(target_id),
        F.min("dist").alias("dist"),
    )


def _find_candidates(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    query_id: str,
    target_id: str,
    slack: float,
    stretch: float,
) -> DataFrame:
    """Return ``query, x, y, target, near`` for the candidate pairs that remain after bounding box pruning."""
    bounds = (
        bound.alias(name) for name, bound in get_bounds(targets)._asdict().items()
    )
    boxes, n_targets = materialize_counted(
        targets.select(col(target_id).cast("bigint").alias("target"), *bounds)
    )
    partitioner = MedianCuts.fitted_to(boxes, "target", n_targets)
    boxes, blocks = _partition_targets(
        partitioner.with_block(boxes), 1 << partitioner.depth
    )
    directory = (
        _directory(boxes.sparkSession, blocks)
        if n_targets and (partitioner.depth or len(blocks) > 1)
        else None
    )
    query_points = queries.select(
        col(query_id).cast("bigint").alias("query"),
        *POSITION,
        lit(math.inf).alias("reach")
    )
    results = _search_blocks(
        partitioner.with_block(query_points), boxes, k, slack, directory, stretch
    )
    if directory:
        results = materialize(results)
        routed_queries = results.where("block IS NOT NULL").select(
            *query_points.columns, "block"
        )
        results = results.union(
            _search_blocks(routed_queries, boxes, k, slack, None, stretch)
        )
    return results.where("target IS NOT NULL").select(
        "query", *POSITION, "target", "near"
    )


def _partition_targets(boxes: DataFrame, n_blocks: int) -> tuple[DataFrame, pa.Table]:
    """Split blocks that exceed twice the task row limit; return the targets and each block's size and extent."""

    def collect_block_stats(df: DataFrame) -> pa.Table:
        return (
            df.groupBy("block")
            .agg(count("*").alias("n"), *extent_aggregates(Box.columns()))
            .toArrow()
        )

    blocks = collect_block_stats(boxes)
    rows_per_task = task_rows(boxes.sparkSession)
    block_sizes = zip(blocks["block"].to_pylist(), blocks["n"].to_pylist())
    extra_block_counts = {
        block: (size - 1) // rows_per_task
        for block, size in block_sizes
        if size > 2 * rows_per_task
    }
    if not extra_block_counts:
        return boxes, blocks
    first_extra_ids = zip(
        extra_block_counts, accumulate(extra_block_counts.values(), initial=n_blocks)
    )
    oversized_blocks = create_local_table(
        boxes.sparkSession, first_extra_ids, "block int, spare_block int"
    )
    boxes = materialize(split_oversized_blocks(boxes, "target", oversized_blocks))
    return boxes, collect_block_stats(boxes)


def _directory(spark: SparkSession, blocks: pa.Table) -> Broadcast:
    """Broadcast a spatial index of the non-empty blocks' extents, with roughly one entry per task."""
    extents = np.vstack([blocks[name].to_numpy() for name in BOUNDS])
    tree = box_tree.build(extents, blocks["n"].to_numpy(), leaf_size=2)
    return spark.sparkContext.broadcast(
        {"tree": tree, "blocks": blocks["block"].to_numpy()}
    )


def _search_blocks(
    query_points: DataFrame,
    boxes: DataFrame,
    k: int,
    slack: float,
    directory: Broadcast | None,
    stretch: float,
) -> DataFrame:
    """Cogroup queries with their blocks' targets and search each group.

    Blocks with no queries are not shuffled; hot blocks are replicated across tasks.
    """
    query_counts = dict(query_points.groupBy("block").count().collect())
    rows_per_task = task_rows(query_points.sparkSession)
    task_counts = [
        math.ceil(query_counts.get(block, 0) / rows_per_task)
        for block in range(max(query_counts, default=0) + 1)
    ]
    n_tasks = get(constant_array(task_counts, "int"), col("block"))
    first_task = get(
        constant_array(accumulate(task_counts, initial=0), "int"), col("block")
    )
    query_points = query_points.withColumn(
        "task", first_task + pmod(F.hash("query"), n_tasks)
    )
    boxes = boxes.withColumn(
        "task",
        explode(when(n_tasks > 0, sequence(first_task, first_task + n_tasks - 1))),
    )

    def search_group(queries: pa.Table, targets: pa.Table) -> pa.Table:
        return search_block(
            queries, targets, k, slack, directory and directory.value, stretch
        )

    def group_by_task(df: DataFrame) -> GroupedData:
        return df.repartitionById(max(sum(task_counts), 1), "task").groupBy("task")

    return (
        group_by_task(query_points)
        .cogroup(group_by_task(boxes))
        .applyInArrow(search_group, from_arrow_schema(RESULT_SCHEMA))
    )
