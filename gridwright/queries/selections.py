"""Range and nearest-neighbour queries for a single fixed query window or point."""

from pyspark.sql import DataFrame, SparkSession

from gridwright.geometry import BOUNDS, Circle
from gridwright.jobs.file_queries import query_store_nearest
from gridwright.operators.nearest import nearest
from gridwright.operators.ranges import boxes_in_window, in_circle, in_window
from gridwright.plans.checkpoints import work_folder
from gridwright.queries import inputs
from gridwright.queries.inputs import NEIGHBOURS, QUERY_POINT, WINDOW
from gridwright.sources.catalog import read_table
from gridwright.sources.spatial_store import SpatialStore

CIRCLE = Circle(x=-84.0, y=34.0, radius=1.0)


def range_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landmarks in the query window, including those on its boundary."""
    return in_window(inputs.landmarks(spark, data_dir, "user_data"), WINDOW)


def range_points_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ``range_points`` query on a spatial store, reading only the files near the window."""
    landmarks = inputs.landmarks(spark, data_dir, "user_data")
    return (
        SpatialStore.write(landmarks, "point_id", work_folder(spark, "point-store"))
        .meeting([WINDOW])
        .drop("h")
    )


def range_points_circle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landmarks in or on the query circle (radius one degree), flagging those strictly inside."""
    return in_circle(inputs.landmarks(spark, data_dir), CIRCLE).select(
        "point_id", "dist", "inside"
    )


def range_boxes_contained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature boxes fully contained in the query window."""
    return boxes_in_window(read_table(spark, data_dir, "feature_boxes"), WINDOW).select(
        "box_id", *BOUNDS, "user_data"
    )


def range_boxes_meeting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature boxes that intersect the query window."""
    boxes = read_table(spark, data_dir, "feature_boxes")
    return boxes_in_window(boxes, WINDOW, "meets").select(
        "box_id", *BOUNDS, "user_data"
    )


def range_polygons_contained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parcels fully contained in the query window."""
    return in_window(inputs.parcels(spark, data_dir, "user_data"), WINDOW).select(
        "parcel_id", "rings", "user_data"
    )


def range_polygons_meeting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parcels whose exact geometry intersects the query window."""
    return in_window(
        inputs.parcels(spark, data_dir, "user_data"), WINDOW, "meets"
    ).select("parcel_id", "user_data")


def range_polygons_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parcels whose bounding box intersects the query window, as a cheap candidate filter."""
    return in_window(inputs.parcels(spark, data_dir), WINDOW, "bounds").select(
        "parcel_id", *BOUNDS
    )


def range_polygons_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ``range_polygons_bounds`` query on a spatial store, using stored bounds to avoid reading rings."""
    store = SpatialStore.write(
        inputs.parcels(spark, data_dir),
        "parcel_id",
        work_folder(spark, "polygon-store"),
    )
    return store.meeting([WINDOW]).select("parcel_id", *BOUNDS)


def knn_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 landmarks nearest to the query point."""
    neighbours = nearest(
        inputs.landmarks(spark, data_dir, "user_data"),
        QUERY_POINT,
        NEIGHBOURS,
        "point_id",
    )
    return neighbours.select("place", "point_id", "x", "y", "dist", "user_data")


def knn_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 feature boxes nearest to the query point."""
    neighbours = nearest(
        inputs.feature_boxes(spark, data_dir), QUERY_POINT, NEIGHBOURS, "box_id"
    )
    return neighbours.select("place", "box_id", "dist")


def knn_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 parcels nearest to the query point, by exact point-to-polygon distance."""
    neighbours = nearest(
        inputs.parcels(spark, data_dir), QUERY_POINT, NEIGHBOURS, "parcel_id"
    )
    return neighbours.select("place", "parcel_id", "dist")


def knn_points_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ``knn_points`` query on a spatial store, pruning files that cannot contain a neighbour."""
    landmarks = inputs.landmarks(spark, data_dir, "user_data")
    store = SpatialStore.write(landmarks, "point_id", work_folder(spark, "point-store"))
    neighbours = query_store_nearest(store, [QUERY_POINT], NEIGHBOURS, "point_id")
    return neighbours.select("place", "point_id", "x", "y", "dist", "user_data")


def knn_polygons_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ``knn_polygons`` query on a spatial store, skipping exact distance calculations for distant parcels."""
    store = SpatialStore.write(
        inputs.parcels(spark, data_dir),
        "parcel_id",
        work_folder(spark, "polygon-store"),
    )
    return query_store_nearest(store, [QUERY_POINT], NEIGHBOURS, "parcel_id").select(
        "place", "parcel_id", "dist"
    )
