"""Queries that build spatial grids and partition the map layers by them. Every grid is also written as a table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, try_divide, when

from gridwright.geometry import BOUNDS
from gridwright.jobs.layer_tables import tagging_job
from gridwright.operators import grids
from gridwright.operators.layers import measure
from gridwright.operators.quadtree import quadtree_grid
from gridwright.operators.sampling import TooFewShapesError, sample_exact, sample_size
from gridwright.operators.tagging import Grid
from gridwright.plans.checkpoints import work_folder
from gridwright.queries import inputs
from gridwright.sources.files import write_table
from gridwright.sources.spatial_store import SpatialStore

log = logging.getLogger(__name__)

FINE_PARTITIONS = 80
BALANCED_PARTITIONS = 20
SAMPLED_PARTITIONS = (2, 4, 20)


def grid_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a uniform grid over the landmarks' extent, with each cell's count and share of landmarks to show skew."""
    landmarks = inputs.landmarks(spark, data_dir)
    count, extent = measure(landmarks)
    cell_counts = Grid(grids.equal_grid(spark, extent, FINE_PARTITIONS)).loads(
        landmarks
    )
    return _write_grid(
        cell_counts.withColumn("share", try_divide("n_shapes", lit(count))), "n_points"
    )


def grid_hilbert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the landmarks into 20 Hilbert curve ranges with roughly equal counts."""
    return _write_grid(
        grids.hilbert_grid(inputs.landmarks(spark, data_dir), BALANCED_PARTITIONS),
        "n_points",
    )


def grid_str(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the feature boxes into 20 equal-count cells using Sort-Tile-Recursive (STR) packing."""
    return _write_grid(
        grids.str_grid(
            inputs.feature_boxes(spark, data_dir), "box_id", BALANCED_PARTITIONS
        ),
        "n_boxes",
    )


def grid_voronoi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 20 Voronoi cells around sites sampled evenly from the landmarks."""
    return _write_grid(
        grids.voronoi_grid(
            inputs.landmarks(spark, data_dir), "point_id", BALANCED_PARTITIONS
        ),
        "n_points",
    )


def grid_quadtree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a quadtree over the landmarks, subdividing until no cell contains more than 1/80 of them."""
    return _write_grid(
        quadtree_grid(inputs.landmarks(spark, data_dir), FINE_PARTITIONS), "n_points"
    )


def grid_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1% landmark samples that would be used to build grids of 2, 4 and 20 partitions."""
    landmarks = inputs.landmarks(spark, data_dir)
    count = landmarks.count()
    sample_sizes = dict.fromkeys(SAMPLED_PARTITIONS, 0)
    for partitions in sample_sizes:
        try:
            sample_sizes[partitions] = sample_size(
                count, partitions, multiple_of=partitions**2
            )
        except TooFewShapesError as error:
            log.error("no sample: %s", error)
    partition_counts = array(
        *(
            when(col("rank") < size, partitions)
            for partitions, size in sample_sizes.items()
        )
    )
    sample = sample_exact(landmarks, "point_id", count, max(sample_sizes.values()))
    return sample.select(
        explode(partition_counts).alias("n_partitions"), "point_id", "x", "y"
    ).filter("n_partitions IS NOT NULL")


def tag_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each landmark with its uniform grid cells and the overflow cell, and write them partitioned by cell."""
    folder = work_folder(spark, "tag-points")
    landmarks = inputs.landmarks(spark, data_dir)
    return tagging_job(landmarks, _write_equal_grid(landmarks, folder), folder).select(
        "point_id", "grid_id"
    )


def tag_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag postal windows and districts with landmark grid cells, plus overflow if no single cell contains them."""
    folder = work_folder(spark, "tag-windows")
    boxes = inputs.postal_windows(spark, data_dir).selectExpr(
        "'box' AS layer", "window_id AS shape_id", *BOUNDS
    )
    polygons = inputs.districts(spark, data_dir).selectExpr(
        "'polygon'", "district_id", *BOUNDS
    )
    grid = _write_equal_grid(inputs.landmarks(spark, data_dir), folder)
    return tagging_job(boxes.union(polygons), grid, folder).select(
        "layer", "shape_id", "grid_id"
    )


def tag_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag feature boxes with the cells they intersect in their layer's STR grid, and write them partitioned by cell."""
    folder = work_folder(spark, "tag-boxes")
    boxes = inputs.feature_boxes(spark, data_dir)
    grid = write_table(
        grids.str_grid(boxes, "box_id", BALANCED_PARTITIONS), folder, "grid"
    )
    return tagging_job(boxes, grid, folder).select("box_id", "grid_id")


def tag_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag parcels by bounding box on their layer's uniform grid, plus overflow if no single cell contains them."""
    folder = work_folder(spark, "tag-polygons")
    parcels = inputs.parcels(spark, data_dir)
    return tagging_job(parcels, _write_equal_grid(parcels, folder), folder).select(
        "parcel_id", "grid_id"
    )


def hilbert_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landmarks to a Hilbert-ordered store and read them back with their Hilbert index ``h``."""
    landmarks = inputs.landmarks(spark, data_dir, "user_data")
    return SpatialStore.write(
        landmarks, "point_id", work_folder(spark, "point-store")
    ).shapes


def _write_equal_grid(layer: DataFrame, folder: str) -> DataFrame:
    _, extent = measure(layer)
    return write_table(
        grids.equal_grid(layer.sparkSession, extent, FINE_PARTITIONS).coalesce(1),
        folder,
        "grid",
    )


def _write_grid(cells: DataFrame, count_col: str) -> DataFrame:
    renamed = cells.withColumnRenamed("n_shapes", count_col)
    return write_table(
        renamed.coalesce(1), work_folder(cells.sparkSession, "grid"), "grid"
    )
