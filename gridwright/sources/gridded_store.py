"""A layer that is partitioned by a grid once and reused across many spatial joins.

``shapes`` stores each row once, in the partition of its home cell. ``grid`` stores the cells with the grid type and
sample size used to build them. ``contents`` stores each partition's row count and actual extent, including overflow.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from gridwright.functions.shapes import extent_aggregates
from gridwright.geometry import BOUNDS, get_bounds
from gridwright.operators.grids import GridBuilder
from gridwright.operators.joins import distance_join, spatial_join
from gridwright.operators.layers import buffer
from gridwright.operators.tagging import Grid
from gridwright.sources.files import (
    SUCCESS_MARKER,
    latest_version_path,
    next_version_path,
    write_parquet,
)


@dataclass(frozen=True)
class GriddedStore:
    path: str
    shapes: DataFrame
    grid: DataFrame
    contents: Grid

    @classmethod
    def write(
        cls,
        layer: DataFrame,
        id_column: str,
        grid_type: str,
        n_partitions: int,
        folder: str,
    ) -> "GriddedStore":
        """Store a new version. An unknown grid type or ``TooFewShapes`` is raised before anything is written."""
        builder = GridBuilder(layer, id_column, n_partitions)
        cells = builder.build(grid_type)
        metadata = {
            "grid_type": grid_type,
            "sample_size": 0 if grid_type == "equalgrid" else builder.sample_size,
        }
        version_path = next_version_path(layer.sparkSession, folder)
        grid = write_parquet(
            cells.withColumns({k: lit(v) for k, v in metadata.items()}).coalesce(1),
            f"{version_path}/grid",
        )
        partitioned_df = Grid(grid).with_home_cell(layer).hint("rebalance", "grid_id")
        shapes = write_parquet(
            partitioned_df, f"{version_path}/shapes", split_by=["grid_id"]
        )
        cell_stats = shapes.groupBy("grid_id").agg(
            count("*").alias("n_shapes"), *extent_aggregates(get_bounds(shapes))
        )
        return cls(
            version_path,
            shapes,
            grid,
            Grid(write_parquet(cell_stats, f"{version_path}/contents")),
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "GriddedStore":
        """Open the latest complete version of the store. Raises ``FileNotFoundError`` if there is none."""
        version_path = latest_version_path(
            spark, folder, marker=f"contents/{SUCCESS_MARKER}"
        )
        shapes, grid, cell_stats = (
            spark.read.parquet(f"{version_path}/{name}")
            for name in ("shapes", "grid", "contents")
        )
        return cls(version_path, shapes, grid, Grid(cell_stats))

    def join(self, windows: DataFrame, predicate: str = "contains") -> DataFrame:
        """Run ``spatial_join`` with the stored shapes as the object side."""
        return spatial_join(self.near(windows), windows, predicate)

    def distance_join(self, centres: DataFrame, radius: float) -> DataFrame:
        return distance_join(self.near(buffer(centres, radius)), centres, radius)

    def near(self, windows: DataFrame) -> DataFrame:
        """Read the partitions whose data extent intersects a window's bounding box. All others are pruned."""
        matched_cells = (
            self.contents.with_cells_met(windows.select(*BOUNDS))
            .select("grid_id")
            .distinct()
            .collect()
        )
        shapes = self.shapes.drop("grid_id")
        paths = [f"{self.path}/shapes/grid_id={cell.grid_id}" for cell in matched_cells]
        return (
            shapes.sparkSession.read.schema(shapes.schema).parquet(*paths)
            if paths
            else shapes.limit(0)
        )
