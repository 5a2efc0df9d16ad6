"""Statistical significance tests for hot spot scores."""

import random
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from gridwright.hotspots.cube import CELL, Cube
from gridwright.hotspots.scores import BLOCK_OFFSETS, block_sums, score_all_cells
from gridwright.plans.checkpoints import materialize
from gridwright.plans.ordering import with_rank
from gridwright.plans.shaping import create_local_table

# False discovery rate for each confidence level.
FALSE_DISCOVERY_RATES = {99: 0.01, 95: 0.05, 90: 0.10}

# Spark has no built-in erfc, but ships with Commons Math.
_NORMAL_TAIL = "double(java_method('org.apache.commons.math3.special.Erf', 'erfc', z / sqrt(2))) / 2"


def significant_cells(cube: Cube) -> DataFrame:
    """Return the hot cells that pass the Benjamini-Hochberg procedure, each with its highest passing ``confidence``.

    The i-th ranked of n cells passes at false discovery rate q if its p-value is at most q i / n,
    in which case all higher-scoring cells also pass.
    """
    min_z = NormalDist().inv_cdf(1 - max(FALSE_DISCOVERY_RATES.values()))
    candidates = materialize(
        score_all_cells(cube).filter(col("z") >= min_z).select(*CELL, "z")
    )
    ranked_df, _ = with_rank(candidates, [col("z").desc(), *CELL])
    threshold_exprs = (
        expr(f"min(IF(p <= {rate}D * (rank + 1) / {cube.size}, z, NULL))")
        for rate in FALSE_DISCOVERY_RATES.values()
    )
    thresholds = (
        ranked_df.withColumn("p", expr(_NORMAL_TAIL)).agg(*threshold_exprs).first()
    )
    levels = [
        when(col("z") >= lit(threshold).cast("double"), confidence)
        for confidence, threshold in zip(FALSE_DISCOVERY_RATES, thresholds)
    ]
    return candidates.withColumn("confidence", coalesce(*levels)).filter(
        "confidence IS NOT NULL"
    )


def permutation_test(cube: Cube, n_permutations: int = 999, seed: int = 0) -> DataFrame:
    """Compute each non-empty cell's ``neighbour_sum`` and its upper-tail ``p_value`` by conditional permutation.

    All cells share the same random samples, so the cost is one lookup per sampled cell and one search per tested
    cell. A cell with ``m`` neighbours uses the first ``m`` cells of each sample. If those include
    the tested cell itself, it is replaced by the next cell in the sample.

    Each broadcast table has at most one row per sampled cell, regardless of the size of the cube.
    """
    samples = _sample_cells(cube, n_permutations, seed)
    sums_by_size = samples.groupBy(col("slot").alias("m")).agg(
        sort_array(collect_list("before"), asc=False).alias("sums")
    )
    samples_by_cell = (
        samples.filter("value > 0")
        .groupBy("number")
        .agg(expr("collect_list(struct(slot, slots)) AS own_draws"))
    )

    cells = block_sums(cube).withColumns(
        {
            "neighbour_sum": expr("block_sum - value"),
            "m": expr("block_cells - 1"),
            "number": cube.number(),
        }
    )
    cells = _with_exceedance_count(
        cells.join(broadcast(sums_by_size), "m"), n_permutations
    ).drop("sums")
    self_sample_correction = """aggregate(filter(own_draws, own -> own.slot < m), 0, (change, own) -> change
        - int(own.slots[m].before >= neighbour_sum)
        + int(own.slots[m].before - value + own.slots[m].value >= neighbour_sum))"""
    p_value = f"(1 + reached + coalesce({self_sample_correction}, 0)) / {n_permutations + 1} AS p_value"
    return cells.join(broadcast(samples_by_cell), "number", "left").selectExpr(
        *CELL, "neighbour_sum", p_value
    )


def _sample_cells(cube: Cube, n_permutations: int, seed: int) -> DataFrame:
    """Sample a cell per ``draw`` and ``slot``, with its ``number``, ``value``, prefix sum ``before`` and all ``slots``."""
    rng = random.Random(seed)
    sample_size = min(len(BLOCK_OFFSETS), cube.size)
    sample_rows = [
        (draw, slot, cell_index)
        for draw in range(n_permutations)
        for slot, cell_index in enumerate(rng.sample(range(cube.size), sample_size))
    ]
    samples = create_local_table(
        cube.cells.sparkSession, sample_rows, "draw int, slot int, number bigint"
    )
    non_empty_samples = cube.cells.select(cube.number().alias("number"), "value").join(
        broadcast(samples), "number"
    )

    running_window = Window.partitionBy("draw").orderBy("slot")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return materialize(
        samples.withColumn("value", lit(0))
        .unionByName(non_empty_samples)
        .groupBy(*samples.columns)
        .agg(F.sum("value").alias("value"))
        .withColumn("before", F.sum("value").over(running_window) - col("value"))
        .withColumn("slots", collect_list(struct("before", "value")).over(full_window))
    )


def _with_exceedance_count(cells: DataFrame, n_permutations: int) -> DataFrame:
    """Add ``reached``, the number of entries >= ``neighbour_sum`` in the descending ``sums``, using binary search."""
    cells = cells.withColumn("reached", lit(0))
    for stride in (1 << bit for bit in reversed(range(n_permutations.bit_length()))):
        increment = (
            f"IF(get(sums, reached + {stride - 1}) >= neighbour_sum, {stride}, 0)"
        )
        cells = cells.withColumn("reached", expr(f"reached + {increment}"))
    return cells
