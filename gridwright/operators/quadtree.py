"""Quadtree partitioning for skewed layers: cells are split into quadrants until none exceeds its capacity.

Each shape's path to the maximum depth is computed once and encoded as an integer with one base-4 digit
per level. Each subsequent pass counts several levels below the cells that are still overloaded. There are
fewer such cells than partitions, so the data collected to the driver depends only on the partition count.
"""

import math
from collections import Counter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, shiftright

from gridwright.geometry import BOUNDS_SCHEMA, Box, get_centre
from gridwright.operators.layers import measure
from gridwright.plans.checkpoints import materialize
from gridwright.plans.shaping import create_local_table

LEVELS_PER_PASS = 4


class _Cell(NamedTuple):
    path: int
    depth: int
    box: Box

    @property
    def name(self) -> str:
        return "r" + "".join(
            str((self.path >> (2 * level)) % 4) for level in reversed(range(self.depth))
        )

    def quarters(self) -> list["_Cell"]:
        box, centre = self.box, self.box.centre
        quadrants = [
            Box(min_x, min_y, max_x, max_y)
            for min_y, max_y in ((box.min_y, centre.y), (centre.y, box.max_y))
            for min_x, max_x in ((box.min_x, centre.x), (centre.x, box.max_x))
        ]
        return [
            _Cell(4 * self.path + digit, self.depth + 1, quadrant)
            for digit, quadrant in enumerate(quadrants)
        ]


def quadtree_grid(
    layer: DataFrame, n_partitions: int, max_depth: int = 16
) -> DataFrame:
    """Return the quadtree's leaf cells, including empty ones, with ``path``, ``depth``, bounds and ``n_shapes``.

    The root's path is ``r``. Each quadrant appends 0 (low x, low y), 1 (high x), 2 (high y) or 3 (both high).
    A shape is assigned to the cell containing its centre; a centre on a split line goes to the high side.
    """
    schema = f"path string, depth int, {BOUNDS_SCHEMA}, n_shapes bigint"
    n_shapes, extent = measure(layer)
    if extent is None:
        return create_local_table(layer.sparkSession, [], schema)

    path_counts = materialize(
        _paths(layer, extent, max_depth).groupBy("path").agg(count("*").alias("n"))
    )
    capacity = math.ceil(n_shapes / n_partitions)
    cell_counts, frontier, leaves = (
        Counter({(0, 0): n_shapes}),
        [_Cell(0, 0, extent)],
        [],
    )
    for depth in range(max_depth):
        overloaded = [
            cell for cell in frontier if cell_counts[depth, cell.path] > capacity
        ]
        leaves += [
            cell for cell in frontier if cell_counts[depth, cell.path] <= capacity
        ]
        if overloaded and depth % LEVELS_PER_PASS == 0:
            cell_counts += _count_descendant_cells(path_counts, overloaded, max_depth)
        frontier = [child for cell in overloaded for child in cell.quarters()]
    rows = [
        (cell.name, cell.depth, *cell.box, cell_counts[cell.depth, cell.path])
        for cell in leaves + frontier
    ]
    return create_local_table(layer.sparkSession, sorted(rows), schema)


def _paths(layer: DataFrame, extent: Box, depth: int) -> DataFrame:
    """Compute each shape's ``path``, bisecting level by level so the split lines match ``_Cell`` exactly."""
    # Eliminating null checks keeps the generated code for all levels small enough for the JVM to compile.
    centre = [
        coalesce(value, lit(0.0)).alias(axis)
        for axis, value in get_centre(layer)._asdict().items()
    ]
    root_bounds = [lit(bound).alias(name) for name, bound in extent._asdict().items()]
    df = layer.select(*centre, *root_bounds, expr("0L AS path"))
    for _ in range(depth):
        df = df.selectExpr(
            "*", "(min_x + max_x) * 0.5D AS mid_x", "(min_y + max_y) * 0.5D AS mid_y"
        ).selectExpr(
            "x",
            "y",
            *(
                f"IF({axis} >= mid_{axis}, mid_{axis}, min_{axis}) AS min_{axis}"
                for axis in "xy"
            ),
            *(
                f"IF({axis} >= mid_{axis}, max_{axis}, mid_{axis}) AS max_{axis}"
                for axis in "xy"
            ),
            "shiftleft(path, 2) | IF(y >= mid_y, 2L, 0L) | IF(x >= mid_x, 1L, 0L) AS path",
        )
    return df


def _count_descendant_cells(
    path_counts: DataFrame, cells: list[_Cell], max_depth: int
) -> Counter:
    """Count shapes by (depth, path) for the next levels below ``cells``, which must all have the same depth."""
    depth = cells[0].depth
    end_depth = min(depth + LEVELS_PER_PASS, max_depth)
    descendants = path_counts.filter(
        shiftright("path", 2 * (max_depth - depth)).isin([cell.path for cell in cells])
    )
    cell_counts = Counter()
    for path, n in (
        descendants.groupBy(shiftright("path", 2 * (max_depth - end_depth)))
        .agg(F.sum("n"))
        .collect()
    ):
        for level in range(depth + 1, end_depth + 1):
            cell_counts[level, path >> (2 * (end_depth - level))] += n
    return cell_counts
