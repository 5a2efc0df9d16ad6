"""Queries that run the file-to-file jobs on the archived raw files."""

from pyspark.sql import DataFrame, SparkSession

from gridwright.geometry import BOUNDS, Kind, Point
from gridwright.jobs.file_joins import WindowSets, distance_join_job, join_job
from gridwright.jobs.file_queries import (
    nearest_job,
    range_job,
    store_job,
    query_store_nearest,
    query_store_ranges,
)
from gridwright.jobs.hotspot_report import report_hot_spots
from gridwright.plans.checkpoints import work_folder
from gridwright.queries import inputs
from gridwright.queries.inputs import (
    DELIMITED,
    NEAR_RADIUS,
    NEIGHBOURS,
    QUERY_POINT,
    WINDOW,
)
from gridwright.sources.spatial_store import SpatialStore

# North-east offsets, in degrees, applied to successive queries in a series.
SHIFTS = range(10)


def hotspot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a CSV report of the top 50 space-time pick-up hot spots from the raw trip files."""
    folder = work_folder(spark, "hotspot-job")
    return report_hot_spots(
        spark, inputs.restore_trip_files(spark, data_dir, folder), folder, numbered=True
    )


def box_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the box file records fully contained in the default query window."""
    folder = work_folder(spark, "range-job")
    sources = inputs.restore_map_files(spark, data_dir, folder, ["boxes"], DELIMITED)
    return range_job(spark, "boxes", sources, WINDOW, folder).select(
        "line_id", *BOUNDS, "user_data"
    )


def box_knn_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 box file records nearest to the default query point."""
    folder = work_folder(spark, "nearest-job")
    sources = inputs.restore_map_files(spark, data_dir, folder, ["boxes"], DELIMITED)
    neighbours = nearest_job(spark, "boxes", sources, QUERY_POINT, NEIGHBOURS, folder)
    return neighbours.select("place", "line_id", *BOUNDS, "dist", "user_data")


def box_range_stored_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the box files into a spatial store, then return the distinct boxes intersecting each shifted window."""
    windows = [WINDOW.shifted(shift, shift) for shift in SHIFTS]
    matches = query_store_ranges(_box_store(spark, data_dir), windows, "line_id")
    return matches.selectExpr("window_no AS shift", "line_id", *BOUNDS)


def box_knn_stored_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the box files into a spatial store, then return the 1,000 boxes nearest to each shifted point."""
    points = [Point(QUERY_POINT.x + shift, QUERY_POINT.y + shift) for shift in SHIFTS]
    neighbours = query_store_nearest(
        _box_store(spark, data_dir), points, NEIGHBOURS, "line_id"
    )
    return neighbours.selectExpr("query_no AS shift", "place", "line_id", "dist")


def point_window_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the point and window files and count the distinct points in each distinct window."""
    return _join_files(spark, data_dir, "points", "contains").sizes("n_points")


def box_join_contains_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the box and window files and count the distinct boxes fully contained in each distinct window."""
    return _join_files(spark, data_dir, "boxes", "contains").sizes("n_boxes")


def box_join_meets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each distinct window with the distinct boxes it intersects, or with null if there are none."""
    return (
        _join_files(spark, data_dir, "boxes", "meets")
        .pairs()
        .toDF("window_line_id", "box_line_id")
    )


def point_polygon_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the point and polygon files and count the distinct points strictly inside each distinct polygon."""
    folder = work_folder(spark, "join-job")
    points = inputs.restore_map_files(spark, data_dir, folder, ["points"], DELIMITED)
    polygons = inputs.restore_map_files(
        spark, data_dir, folder, ["polygons"], DELIMITED
    )
    joined = join_job(spark, "points", points, polygons, folder, window_kind="polygons")
    return joined.sizes("n_points").select("window_line_id", "n_points")


def point_distance_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-join the point files and count the distinct points within about 100 metres of each, including itself."""
    folder = work_folder(spark, "distance-join-job")
    points = inputs.restore_map_files(spark, data_dir, folder, ["points"], DELIMITED)
    joined = distance_join_job(spark, "points", points, points, NEAR_RADIUS, folder)
    return joined.sizes("n_near").withColumnRenamed("window_line_id", "line_id")


def _box_store(spark: SparkSession, data_dir: str) -> SpatialStore:
    folder = work_folder(spark, "store-job")
    return store_job(
        spark,
        "boxes",
        inputs.restore_map_files(spark, data_dir, folder, ["boxes"], DELIMITED),
        folder,
    )


def _join_files(
    spark: SparkSession, data_dir: str, kind: Kind, predicate: str
) -> WindowSets:
    folder = work_folder(spark, "join-job")
    shapes, windows = (
        inputs.restore_map_files(spark, data_dir, folder, [layer], DELIMITED)
        for layer in (kind, "windows")
    )
    return join_job(spark, kind, shapes, windows, folder, predicate=predicate)
