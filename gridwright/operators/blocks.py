"""Spatial partitioning into blocks with roughly equal numbers of shapes, regardless of skew."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lit, row_number

from gridwright.functions.numbers import constant_array, deterministic_uniform
from gridwright.geometry import get_centre
from gridwright.kernels.box_tree import split_at_medians
from gridwright.plans.limits import task_rows
from gridwright.plans.shaping import with_pinned_columns
from gridwright.plans.skew import join_lookup

# These bound the sample collected to choose the splits. Blocks that remain oversized are split again.
MAX_DEPTH = 17
SAMPLES_PER_BLOCK = 16
MIN_SAMPLES = 1024
# Smaller blocks do not justify the overhead of a separate task.
MIN_BLOCK_ROWS = 4096


@dataclass(frozen=True)
class MedianCuts:
    """K-d tree splits from ``split_at_medians``: ``depth`` levels that define ``2**depth`` blocks."""

    depth: int
    axes: np.ndarray
    medians: np.ndarray

    @classmethod
    def fitted_to(cls, layer: DataFrame, id_column: str, n_rows: int) -> "MedianCuts":
        """Fit splits to a sample of the layer's ``n_rows`` shapes, targeting blocks that each fit in one task."""
        spark = layer.sparkSession
        n_blocks = max(
            n_rows / task_rows(spark),
            min(spark.sparkContext.defaultParallelism, n_rows / MIN_BLOCK_ROWS),
            2,
        )
        depth = min(math.ceil(math.log2(n_blocks)), MAX_DEPTH)
        fraction = max(SAMPLES_PER_BLOCK << depth, MIN_SAMPLES) / max(n_rows, 1)
        sample = (
            layer.filter(deterministic_uniform(id_column) < fraction)
            .select(*get_centre(layer))
            .toArrow()
        )
        centres = np.vstack([column.to_numpy() for column in sample.columns])
        depth = min(depth, max(sample.num_rows.bit_length() - 1, 0))
        _, axes, medians = split_at_medians(centres[:, np.lexsort(centres)], depth)
        return cls(depth, axes, medians)

    def with_block(self, layer: DataFrame) -> DataFrame:
        """Add the ``block`` id of each shape's centre, using one bit per level.

        Ties on the split axis are broken by the other axis, so shapes along a split line are also partitioned.
        """
        is_above_split = """IF(_axes[block] = 0,
            _x > _xs[block] OR (_x = _xs[block] AND _y >= _ys[block]),
            _y > _ys[block] OR (_y = _ys[block] AND _x >= _xs[block]))"""
        centre = get_centre(layer)
        df = layer.withColumns({"_x": centre.x, "_y": centre.y, "block": lit(0)})
        for level in (slice(1 << depth, 2 << depth) for depth in range(self.depth)):
            xs, ys = (
                constant_array(values, "double")
                for values in self.medians[:, level].tolist()
            )
            df = df.withColumns(
                {
                    "_axes": constant_array(self.axes[level].tolist(), "int"),
                    "_xs": xs,
                    "_ys": ys,
                }
            )
            df = with_pinned_columns(
                df, _next=expr(f"2 * block + int({is_above_split})")
            )
            df = df.drop("block").withColumnRenamed("_next", "block")
        return df.select(*layer.columns, "block")


def split_oversized_blocks(
    layer: DataFrame, id_column: str, oversized_blocks: DataFrame
) -> DataFrame:
    """Split oversized blocks into strips that each fit in one task. Only the first strip keeps the block's id.

    ``oversized_blocks`` holds each ``block`` to split and ``spare_block``, the first id for its additional strips.
    """
    joined = join_lookup(layer, oversized_blocks, ["block"])
    row_index = (
        row_number().over(
            Window.partitionBy("block").orderBy(*get_centre(layer), id_column)
        )
        - 1
    )
    strips = joined.filter("spare_block IS NOT NULL").withColumn(
        "_strip", row_index / task_rows(layer.sparkSession)
    )
    renumbered = strips.withColumn(
        "block", expr("IF(_strip < 1, block, spare_block + int(_strip) - 1)")
    )
    return (
        joined.filter("spare_block IS NULL")
        .select(*layer.columns)
        .union(renumbered.select(*layer.columns))
    )
