"""Approximate distinct position counts using fixed-size, mergeable HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)

# 2**14 registers: at most 8 kB per sketch, and a standard error of 0.8%.
LOG_REGISTERS = 14


def position_sketches(points: DataFrame, *group_by: Column | str) -> DataFrame:
    """Compute the exact ``n_points`` and a HyperLogLog ``sketch`` of the positions in each group."""
    sketch = hll_sketch_agg(xxhash64("x", "y"), LOG_REGISTERS)
    return points.groupBy(*group_by).agg(
        count("*").alias("n_points"), sketch.alias("sketch")
    )


def estimate_positions(sketches: DataFrame, *group_by: Column | str) -> DataFrame:
    """Roll up sketches into coarser groups or a grand total, returning ``n_points`` and ``est_positions``."""
    return sketches.groupBy(*group_by).agg(
        coalesce(F.sum("n_points"), lit(0)).alias("n_points"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("est_positions"),
    )
