"""Spatial hot spot analysis without a time axis: polygon scores and heat maps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    when,
)

from gridwright.geometry import shape_columns
from gridwright.hotspots.cube import grid_cell_columns
from gridwright.hotspots.scores import Population
from gridwright.operators.joins import spatial_join
from gridwright.operators.window_totals import count_points_in_polygons
from gridwright.plans.checkpoints import materialize_measured


def score_zones(points: DataFrame, zones: DataFrame, id_column: str) -> DataFrame:
    """Compute Gi* per polygon, using its point count as ``value`` and all intersecting polygons as its block."""
    zone_counts = count_points_in_polygons(points, zones, id_column)
    zone_counts = zone_counts.select(
        id_column, col("n_inside").alias("value"), *shape_columns(zones)
    )
    value = col("value").cast("decimal(19,0)")
    zone_counts, metrics = materialize_measured(
        zone_counts, n=count("*"), total=F.sum(value), squares=F.sum(value * value)
    )
    population = Population(
        metrics["n"], int(metrics["total"] or 0), int(metrics["squares"] or 0)
    )
    blocks = spatial_join(zone_counts, zone_counts, "meets").groupBy(id_column, "value")
    blocks = blocks.agg(
        count("*").cast("int").alias("block_cells"), F.sum("w_value").alias("block_sum")
    )
    return blocks.withColumn("z", population.z(col("block_sum"), col("block_cells")))


def heat_map(
    points: DataFrame, cells_per_unit: int, scale_factors: Sequence[int]
) -> DataFrame:
    """Count points on nested grids, with ``intensity`` normalized by the maximum count per ``cells_per_unit``.

    Points are counted once on the finest grid, then rolled up into cells ``scale_factors`` times as wide.
    """
    base_counts = points.groupBy(*grid_cell_columns(cells_per_unit)).agg(
        count("*").alias("value")
    )
    levels = base_counts.withColumn("factor", explode(array(*map(lit, scale_factors))))
    cell_cols = [
        floor(col(name) / col("factor")).cast("int").alias(name)
        for name in ("cx", "cy")
    ]
    max_exprs = {
        str(factor): F.max(when(col("factor") == factor, col("value")))
        for factor in scale_factors
    }
    cells, max_counts = materialize_measured(
        levels.groupBy("factor", *cell_cols).agg(F.sum("value").alias("value")),
        **max_exprs,
    )
    max_count = coalesce(
        *(
            when(col("factor") == factor, max_counts[str(factor)])
            for factor in scale_factors
        )
    )
    resolution = expr(f"int({cells_per_unit} div factor) AS cells_per_unit")
    return cells.select(
        resolution, "cx", "cy", "value", (col("value") / max_count).alias("intensity")
    )
