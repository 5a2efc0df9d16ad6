"""Grid cell assignment and grid-partitioned spatial joins."""

import math
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, explode, expr, lit, struct

from gridwright.functions.shapes import extent_aggregates
from gridwright.functions.sql_text import SqlBox, nested_if, sql_double
from gridwright.geometry import BOUNDS, Box, infer_shape_kind
from gridwright.operators.joins import spatial_join
from gridwright.operators.window_totals import with_totals
from gridwright.plans.checkpoints import materialize, materialize_measured
from gridwright.plans.shaping import with_pinned_columns
from gridwright.plans.skew import LookupTable

# Id of the catch-all cell for shapes that the grid does not cover.
OVERFLOW = -1
TILES_PER_CELL_SIDE = 4
# Up to this many cells are inlined as literals and tested in order, avoiding a join and a higher-order function.
FEW_CELLS = 32


class Grid:
    """A table of cells (``grid_id`` and bounds) that can be reused to partition multiple layers.

    Cells may overlap and leave gaps. They are indexed by uniform tiles whose resolution scales with the
    cell count, so a shape is compared only with nearby cells.
    """

    def __init__(self, cells: DataFrame):
        self.cells, metrics = materialize_measured(
            cells,
            n_cells=count("*"),
            **dict(zip(BOUNDS, extent_aggregates(Box.columns()))),
        )
        self.n_cells = metrics["n_cells"]
        self._extent = Box(*(metrics[name] or 0.0 for name in BOUNDS))
        self._tiles_per_axis = TILES_PER_CELL_SIDE * max(math.isqrt(self.n_cells), 1)

    def with_cells_met(self, layer: DataFrame) -> DataFrame:
        """Return each shape once per cell that its bounding box intersects, boundaries included."""
        bounds = SqlBox.of(layer)
        cell = SqlBox.columns("_cell.")
        candidates = self._raster.attach_to(self._in_tiles(layer), "inner").withColumn(
            "_cell", explode("_cells")
        )
        # Deduplicate by keeping each pair only in the tile containing the lower-left corner of its intersection.
        overlap_tiles = self._tiles(bounds.shared_with(cell))
        pairs = candidates.filter(
            f"{bounds.meets(cell)} AND _tx = {overlap_tiles.min_x} AND _ty = {overlap_tiles.min_y}"
        )
        return pairs.select(*layer.columns, "_cell.grid_id")

    def with_home_cell(self, layer: DataFrame) -> DataFrame:
        """Assign each shape exactly one home cell: the lowest-id cell that fully contains it, or ``OVERFLOW``."""
        bounds = SqlBox.of(layer)
        if self.n_cells <= FEW_CELLS:
            cases = [
                (cell.contains(bounds), str(grid_id))
                for grid_id, cell in self._constant_cells
            ]
            home_cell_id = expr(nested_if(*cases, otherwise=str(OVERFLOW)))
            return with_pinned_columns(
                layer, grid_id=home_cell_id.cast(self.cells.schema["grid_id"].dataType)
            )
        tiles = self._tiles(bounds)
        joined = self._raster.attach_to(
            layer.selectExpr("*", f"{tiles.min_x} AS _tx", f"{tiles.min_y} AS _ty")
        )
        containing_cells = (
            f"filter(_cells, cell -> {SqlBox.columns('cell.').contains(bounds)})"
        )
        home_cell_id = expr(
            f"coalesce(array_min({containing_cells}.grid_id), {OVERFLOW})"
        )
        return with_pinned_columns(joined, grid_id=home_cell_id).select(
            *layer.columns, "grid_id"
        )

    def tag(self, layer: DataFrame) -> DataFrame:
        """Tag each shape with every cell it intersects, so that any two intersecting shapes share a ``grid_id``.

        To guarantee this, all points and any shapes not contained in a single cell are also tagged ``OVERFLOW``.
        """
        if infer_shape_kind(layer) == "points":
            overflow = layer.withColumn("grid_id", lit(OVERFLOW))
        else:
            overflow = self.with_home_cell(layer).filter(col("grid_id") == OVERFLOW)
        return self.with_cells_met(layer).union(overflow)

    def loads(self, layer: DataFrame) -> DataFrame:
        """Report skew by returning every cell with ``n_shapes``, the number of shapes that intersect it."""
        cell_counts = (
            self.with_cells_met(layer)
            .groupBy("grid_id")
            .agg(count("*").alias("n_shapes"))
        )
        return with_totals(self.cells, cell_counts, ["grid_id"])

    def join(
        self, objects: DataFrame, windows: DataFrame, predicate: str = "contains"
    ) -> DataFrame:
        """Run ``spatial_join`` with ``grid_id`` as part of the join key; the pairs do not depend on the grid.

        Objects are assigned to their home cell. Windows are replicated to the cells they intersect and the overflow
        cell, so each pair is found exactly once, even outside the grid. An object within a window is also within
        that window's home cell, so containment joins skip higher-id cells and the overflow cell for that window.
        """
        if predicate == "contains" or infer_shape_kind(objects) == "points":
            replicas = self._visits(
                self.with_home_cell(windows).withColumnRenamed("grid_id", "_home")
            )
            replicas = replicas.filter(
                f"_home = {OVERFLOW} OR grid_id != {OVERFLOW} AND grid_id <= _home"
            ).drop("_home")
        else:
            replicas = self._visits(windows)
        return spatial_join(
            self.with_home_cell(objects),
            materialize(replicas),
            predicate,
            on=["grid_id"],
        )

    def _visits(self, windows: DataFrame) -> DataFrame:
        return self.with_cells_met(windows).union(
            windows.withColumn("grid_id", lit(OVERFLOW))
        )

    @cached_property
    def _constant_cells(self) -> list[tuple[int, SqlBox]]:
        cells = sorted(self.cells.select("grid_id", *BOUNDS).dropna().collect())
        return [(grid_id, SqlBox(*map(sql_double, box))) for grid_id, *box in cells]

    @cached_property
    def _raster(self) -> LookupTable:
        by_tile = self._in_tiles(self.cells.select("grid_id", *BOUNDS)).groupBy(
            "_tx", "_ty"
        )
        return LookupTable(
            by_tile.agg(collect_list(struct("grid_id", *BOUNDS)).alias("_cells")),
            ["_tx", "_ty"],
        )

    def _in_tiles(self, layer: DataFrame) -> DataFrame:
        tiles = self._tiles(SqlBox.of(layer))
        if infer_shape_kind(layer) == "points":
            return layer.selectExpr(
                "*", f"{tiles.min_x} AS _tx", f"{tiles.min_y} AS _ty"
            )
        with_tile_x = layer.selectExpr(
            "*", f"explode(sequence({tiles.min_x}, {tiles.max_x})) AS _tx"
        )
        return with_tile_x.selectExpr(
            "*", f"explode(sequence({tiles.min_y}, {tiles.max_y})) AS _ty"
        )

    def _tiles(self, box: SqlBox) -> SqlBox:
        """Return the tile index range of a box. Coordinates outside the grid are clamped to the outermost tiles."""

        def to_tile(coordinate: str, low: float, high: float) -> str:
            tile_size = (high - low) / self._tiles_per_axis or 1.0
            index = (
                f"floor(({coordinate} - {sql_double(low)}) / {sql_double(tile_size)})"
            )
            return f"int(least(greatest({index}, 0), {self._tiles_per_axis - 1}))"

        xs = (self._extent.min_x, self._extent.max_x)
        ys = (self._extent.min_y, self._extent.max_y)
        return SqlBox(
            to_tile(box.min_x, *xs),
            to_tile(box.min_y, *ys),
            to_tile(box.max_x, *xs),
            to_tile(box.max_y, *ys),
        )
