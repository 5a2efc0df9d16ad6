"""Global Moran's I (Moran, 1950), a measure of autocorrelation between neighbouring cells of a cube."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from gridwright.hotspots.cube import CELL, Cube
from gridwright.plans.shaping import create_local_table


def morans_i(cube: Cube, radii: range) -> DataFrame:
    """Compute ``n_links``, ``moran_i`` and its ``z`` score under normality for each neighbourhood radius (``reach``).

    A cell's neighbours are the other cells within ``reach`` on each axis. Empty cells are included, but cost scales
    with the non-empty ones. The result is empty if all values are equal, and z is null if all cells are neighbours.
    """
    n, rows = cube.size, []
    mean = Fraction(cube.total, n)
    sum_sq_dev = cube.total_squares - mean * cube.total
    for radius, product_sum, value_sum in (
        _link_sums(cube, radii).collect() if sum_sq_dev else []
    ):
        widths = [
            [min(i + radius, axis[-1]) - max(i - radius, axis[0]) + 1 for i in axis]
            for axis in cube.axes
        ]
        n_links = math.prod(map(sum, widths)) - n
        sum_sq_degrees = (
            math.prod(sum(width**2 for width in axis) for axis in widths)
            - 2 * n_links
            - n
        )
        moran = (
            n
            * (int(product_sum) - 2 * mean * int(value_sum) + mean**2 * n_links)
            / (n_links * sum_sq_dev)
        )
        expected = Fraction(-1, n - 1)
        variance = (
            Fraction(
                2 * n**2 * n_links - 4 * n * sum_sq_degrees + 3 * n_links**2,
                (n**2 - 1) * n_links**2,
            )
            - expected**2
        )
        rows.append(
            (
                radius,
                n_links,
                float(moran),
                (moran - expected) / math.sqrt(variance) if variance else None,
            )
        )
    return create_local_table(
        cube.cells.sparkSession,
        sorted(rows),
        "reach int, n_links bigint, moran_i double, z double",
    )


def _link_sums(cube: Cube, radii: range) -> DataFrame:
    """For each radius, sum ``x_i * x_j`` and ``x_i`` over all ordered pairs of neighbouring cell values.

    Blocks are summed one axis at a time, so each cell is replicated along three axes rather than to a whole block.
    """
    blocks = cube.cells.withColumn("around", col("value")).withColumn(
        "reach", explode(lit([*radii]))
    )
    widths = []
    for name, axis in zip(CELL, cube.axes):
        low = f"greatest({name} - reach, {axis[0]})"
        high = f"least({name} + reach, {axis[-1]})"
        widths.append(f"({high} - {low} + 1L)")
        blocks = (
            blocks.withColumn("_to", expr(f"explode(sequence({low}, {high}))"))
            .withColumns(
                {"value": expr(f"IF(_to = {name}, value, 0)"), name: col("_to")}
            )
            .groupBy("reach", *CELL)
            .agg(F.sum("value").alias("value"), F.sum("around").alias("around"))
        )
    value = col("value").cast("decimal(19,0)")
    n_neighbours = expr(" * ".join(widths)) - 1
    return blocks.groupBy("reach").agg(
        F.sum(value * expr("around - value")), F.sum(value * n_neighbours)
    )
