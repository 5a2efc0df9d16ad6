"""Conversions, summaries and unions of single map layers."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gridwright.functions.numbers import all_finite
from gridwright.functions.polygons import polygon_bounds as bounds_of_rings
from gridwright.functions.polygons import ring_validation_error
from gridwright.functions.shapes import box_from_corners
from gridwright.geometry import Box, get_bounds
from gridwright.jobs.layer_tables import validation_job
from gridwright.operators import dissolve, layers
from gridwright.plans.checkpoints import work_folder
from gridwright.plans.shaping import repartition_for_parallelism
from gridwright.queries import inputs
from gridwright.queries.inputs import NEAR_RADIUS
from gridwright.sources.catalog import read_table


def buffer_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer each landmark by about 100 metres, returning the circle and its bounding box."""
    return layers.buffer(inputs.landmarks(spark, data_dir), NEAR_RADIUS)


def boxes_to_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each feature box to a circle whose diameter is the box width."""
    return layers.circles_from_boxes(inputs.feature_boxes(spark, data_dir)).select(
        "box_id", "x", "y", "radius"
    )


def polygon_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum bounding rectangle of each parcel."""
    return layers.bounding_boxes(inputs.parcels(spark, data_dir))


def layer_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extent and the valid and skipped row counts of the point, circle, box and polygon layers."""
    landmarks = read_table(spark, data_dir, "landmarks")
    boxes = read_table(spark, data_dir, "feature_boxes")
    parcels = read_table(spark, data_dir, "parcels")
    point_summary = layers.extent_summary(
        landmarks, all_finite("x", "y"), get_bounds(landmarks)
    )
    summaries = {
        "points": point_summary,
        "circles": point_summary.withColumns(
            Box.columns().grown(NEAR_RADIUS)._asdict()
        ),
        "boxes": layers.extent_summary(
            boxes, all_finite(*layers.CORNERS), box_from_corners(*layers.CORNERS)
        ),
        "polygons": layers.extent_summary(
            parcels, ring_validation_error().isNull(), bounds_of_rings()
        ),
    }
    labelled_summaries = (
        summary.select(lit(name).alias("layer"), "*")
        for name, summary in summaries.items()
    )
    return reduce(DataFrame.union, labelled_summaries)


def distinct_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate landmarks by position, returning the lowest id and landmark count for each."""
    positions = layers.distinct_shapes(
        inputs.landmarks(spark, data_dir), "point_id", "n_points"
    )
    return positions.select("point_id", "x", "y", "n_points")


def extreme_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature boxes with the lowest and highest value of each bound, to show what sets the layer extent."""
    return layers.extreme_shapes(inputs.feature_boxes(spark, data_dir), "box_id")


def polygon_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parcel's first ring validation error or ``ok``, and write valid and invalid parcels separately."""
    validated = validation_job(
        repartition_for_parallelism(read_table(spark, data_dir, "parcels")),
        work_folder(spark, "polygon-validation"),
    )
    return validated.select("parcel_id", "status")


def polygon_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all parcels and return the area and rings of each connected component."""
    components = dissolve.connected_pieces(inputs.parcels(spark, data_dir), "parcel_id")
    return components.selectExpr("piece_id", "n_polygons AS n_parcels", "area", "rings")


def covered_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area covered by parcels per land use and overall, counting overlaps once."""
    areas = dissolve.covered_area(
        inputs.parcels(spark, data_dir, "land_use"), "parcel_id", ["land_use"]
    )
    return areas.selectExpr(
        "IF(overall, 'all', 'use') AS scope",
        "land_use",
        "n_polygons AS n_parcels",
        "area",
    )


def dissolve_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve counties into one geometry per province."""
    provinces = dissolve.dissolve(
        inputs.counties(spark, data_dir, "province"), "county_id", ["province"]
    )
    return provinces.withColumnRenamed("n_polygons", "n_counties")
