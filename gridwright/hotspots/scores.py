"""The Getis-Ord Gi* statistic (Ord and Getis, Geographical Analysis 1995).

Given the count n, mean M and standard deviation S of all values, a block of W cells whose values
sum to T scores ``z = (T - M W) / (S sqrt((n W - W^2) / (n - 1)))``.
"""

import math
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, expr, lit, sqrt, try_divide, when

from gridwright.hotspots.cube import CELL, Cube
from gridwright.plans.ordering import top_rows
from gridwright.plans.shaping import with_pinned_columns

# Two-sided 95% confidence.
HOT_Z_THRESHOLD = 1.96
BLOCK_OFFSETS = list(product((-1, 0, 1), repeat=3))


@dataclass(frozen=True)
class Population:
    """Population statistics used to score a block: count, sum and sum of squares."""

    n: int
    total: int
    total_squares: int

    @classmethod
    def of(cls, cube: Cube, with_empty_cells: bool = True) -> "Population":
        return cls(
            cube.size if with_empty_cells else cube.n_filled,
            cube.total,
            cube.total_squares,
        )

    @property
    def mean(self) -> float:
        return self.total / max(self.n, 1)

    @property
    def deviation(self) -> float:
        return math.sqrt(
            (self.n * self.total_squares - self.total**2) / max(self.n, 1) ** 2
        )

    def z(self, block_sum: Column, block_cells: Column) -> Column:
        """Return the Gi* z-score, or null if the variance is zero or the block covers the whole population."""
        size_factor = sqrt(
            block_cells.cast("double") * (self.n - block_cells) / max(self.n - 1, 1)
        )
        return when(
            block_cells < self.n,
            try_divide(
                block_sum - self.mean * block_cells, self.deviation * size_factor
            ),
        )

    def whole_number_z(self, block_sum: Column, block_cells: Column) -> Column:
        """Compute Gi* to match implementations that use integer division for the mean, mean square and radicand."""
        mean = self.total // max(self.n, 1)
        stddev = math.sqrt(self.total_squares // max(self.n, 1) - mean**2)
        n_cells = block_cells.cast("bigint")
        size_factor = sqrt(
            call_function("div", n_cells * (self.n - n_cells), lit(max(self.n - 1, 1)))
        )
        return when(
            n_cells < self.n,
            try_divide(block_sum - mean * n_cells, stddev * size_factor),
        )


def explode_to_neighbours(
    cells: DataFrame, offsets: list[tuple[int, int, int]] = BLOCK_OFFSETS
) -> DataFrame:
    """Replicate each row to the cells at the given offsets; ``own`` flags the zero-offset copy."""
    offsets_sql = ", ".join(
        f"({dx}, {dy}, {dt}, {dx == dy == dt == 0})" for dx, dy, dt in offsets
    )
    exploded_df = cells.selectExpr(
        "*", f"inline(array({offsets_sql})) AS (_cx, _cy, _step, own)"
    )
    return exploded_df.withColumns(
        {name: expr(f"{name} + _{name}") for name in CELL}
    ).drop("_cx", "_cy", "_step")


def block_sums(cube: Cube, empty_cells: bool = False) -> DataFrame:
    """Compute ``block_sum`` and the count ``block_cells`` for each cell's 3 x 3 x 3 block, clipped to the cube.

    Only non-empty cells are replicated to their neighbours, so cost scales with the data rather than
    the size of the cube, unless ``empty_cells`` is set to include empty cells in the output.
    """
    contributions = explode_to_neighbours(cube.cells).filter(cube.holds())
    if empty_cells:
        contributions = contributions.union(
            cube.every_cell().selectExpr("*", "0L AS value", "true AS own")
        )
    sums = contributions.groupBy(*CELL).agg(
        expr("sum(IF(own, value, NULL)) AS value"), F.sum("value").alias("block_sum")
    )
    block_cells = " * ".join(
        f"(least({name} + 1, {axis[-1]}) - greatest({name} - 1, {axis[0]}) + 1)"
        for name, axis in zip(CELL, cube.axes)
    )
    return sums.filter("value IS NOT NULL").selectExpr(
        *CELL, "value", f"{block_cells} AS block_cells", "block_sum"
    )


def with_z_score(
    blocks: DataFrame, population: Population, use_integer_math: bool = False
) -> DataFrame:
    """Add the score ``z`` to the result of ``block_sums``."""
    score_fn = population.whole_number_z if use_integer_math else population.z
    return with_pinned_columns(blocks, z=score_fn(col("block_sum"), col("block_cells")))


def score_all_cells(cube: Cube) -> DataFrame:
    """Score every cell, including empty ones, against the whole cube. Return no rows if the variance is zero."""
    return with_z_score(block_sums(cube, empty_cells=True), Population.of(cube)).filter(
        "z IS NOT NULL"
    )


def top_k_hotspots(
    cube: Cube,
    k: int,
    population: Population | None = None,
    use_integer_math: bool = False,
) -> DataFrame:
    """Return the top ``k`` non-empty cells by score, ranked in ``place``. Break ties by ascending step, cx and cy."""
    population = population or Population.of(cube)
    scored_df = with_z_score(block_sums(cube), population, use_integer_math).filter(
        "z IS NOT NULL"
    )
    return top_rows(scored_df, k, [col("z").desc(), "step", "cx", "cy"])
