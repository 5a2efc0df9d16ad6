"""Spatial join queries between map layers."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from gridwright.jobs.grid_comparison import compare_grids
from gridwright.operators import window_totals
from gridwright.operators.joins import (
    distance_join,
    overlapping_boxes,
    spatial_join,
    square_join,
    find_unmatched,
)
from gridwright.operators.nearest_join import nearest_join, snap_to_nearest
from gridwright.operators.overlay import overlay
from gridwright.operators.sampling import TooFewShapesError
from gridwright.operators.zones import assign_to_zones
from gridwright.plans.checkpoints import materialize, work_folder
from gridwright.plans.shaping import create_local_table, repartition_for_parallelism
from gridwright.queries import inputs
from gridwright.queries.inputs import NEAR_RADIUS
from gridwright.sources.gridded_store import GriddedStore

log = logging.getLogger(__name__)

KNN_JOIN_K = 5
KNN_APPROXIMATION_FACTOR = 1.25
COMPARED_PARTITIONS = STORED_PARTITIONS = 20
# Overlaps below this fraction of a parcel's area are sliver artefacts along shared boundaries.
MIN_OVERLAP_FRACTION = 1e-6


def join_point_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join landmarks to the postal windows that contain them."""
    pairs = spatial_join(
        inputs.landmarks(spark, data_dir), inputs.postal_windows(spark, data_dir)
    )
    return pairs.select("window_id", "point_id")


def join_box_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join feature boxes to the postal windows that fully contain them."""
    pairs = spatial_join(
        inputs.feature_boxes(spark, data_dir), inputs.postal_windows(spark, data_dir)
    )
    return pairs.select("window_id", "box_id")


def join_box_meets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join feature boxes to the postal windows they intersect."""
    pairs = spatial_join(
        inputs.feature_boxes(spark, data_dir),
        inputs.postal_windows(spark, data_dir),
        "meets",
    )
    return pairs.select("window_id", "box_id")


def join_point_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join landmarks to the districts that contain them, excluding points on the boundary."""
    pairs = spatial_join(
        repartition_for_parallelism(inputs.landmarks(spark, data_dir)),
        repartition_for_parallelism(inputs.districts(spark, data_dir)),
    )
    return pairs.select("district_id", "point_id")


def join_point_polygon_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join landmarks to districts on bounding box containment to find candidate pairs cheaply."""
    pairs = spatial_join(
        inputs.landmarks(spark, data_dir), inputs.districts(spark, data_dir), "bounds"
    )
    return pairs.select("district_id", "point_id")


def join_polygon_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join parcels to the districts that fully contain them, allowing shared boundaries."""
    pairs = spatial_join(
        repartition_for_parallelism(inputs.parcels(spark, data_dir)),
        repartition_for_parallelism(inputs.districts(spark, data_dir)),
    )
    return pairs.select("district_id", "parcel_id")


def join_polygon_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join parcels to districts on bounding box intersection to find candidate pairs cheaply."""
    pairs = spatial_join(
        inputs.parcels(spark, data_dir).drop("rings"),
        inputs.districts(spark, data_dir),
        "bounds",
    )
    return pairs.select("district_id", "parcel_id")


def district_point_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct landmark positions strictly inside each distinct district geometry."""
    landmarks = inputs.landmarks(spark, data_dir)
    districts = inputs.districts(spark, data_dir)
    return window_totals.set_sizes(landmarks, districts, "district_id").toDF(
        "district_id", "n_positions"
    )


def district_parcel_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct parcel geometries fully contained in each distinct district geometry."""
    parcels = inputs.parcels(spark, data_dir)
    districts = inputs.districts(spark, data_dir)
    return window_totals.set_sizes(parcels, districts, "district_id").toDF(
        "district_id", "n_parcels"
    )


def join_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join query points to landmarks strictly closer than ``NEAR_RADIUS`` (about 100 metres)."""
    pairs = distance_join(
        inputs.landmarks(spark, data_dir),
        inputs.query_points(spark, data_dir),
        NEAR_RADIUS,
    )
    return pairs.select("query_id", "point_id", "dist")


def join_distance_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each query point to the landmarks in the bounding square of its ``NEAR_RADIUS`` circle."""
    pairs = square_join(
        inputs.landmarks(spark, data_dir),
        inputs.query_points(spark, data_dir),
        NEAR_RADIUS,
    )
    return pairs.select("query_id", "point_id")


def join_distance_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the positions closer than ``NEAR_RADIUS`` to each distinct landmark position, including itself."""
    return window_totals.near_sets(
        inputs.landmarks(spark, data_dir), "point_id", NEAR_RADIUS
    )


def join_circle_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join query points to the feature boxes at most ``NEAR_RADIUS`` away."""
    boxes = inputs.feature_boxes(spark, data_dir)
    query_points = inputs.query_points(spark, data_dir)
    return distance_join(boxes, query_points, NEAR_RADIUS, include_rim=True).select(
        "query_id", "box_id", "dist"
    )


def box_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of feature boxes that overlap or touch, to help detect duplicate features."""
    return overlapping_boxes(inputs.feature_boxes(spark, data_dir), "box_id")


def uncovered_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landmarks outside all postal windows, which indicate gaps in delivery coverage."""
    return find_unmatched(
        inputs.landmarks(spark, data_dir),
        inputs.postal_windows(spark, data_dir),
        "point_id",
    )


def window_point_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landmarks and their distinct positions per postal window, including empty windows."""
    landmarks = inputs.landmarks(spark, data_dir)
    windows = inputs.postal_windows(spark, data_dir)
    return window_totals.count_points_in_boxes(landmarks, windows).select(
        "window_id", "n_points", "n_positions"
    )


def approx_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the landmark count per postal window for join sizing; errors arise only near window edges."""
    landmarks = inputs.landmarks(spark, data_dir)
    windows = inputs.postal_windows(spark, data_dir)
    return window_totals.estimate_points_in_boxes(
        landmarks, windows, NEAR_RADIUS
    ).select("window_id", "est_points")


def window_polygon_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parcels each postal window contains and the parcels it intersects."""
    parcels = inputs.parcels(spark, data_dir)
    windows = inputs.postal_windows(spark, data_dir)
    return window_totals.count_shapes_in_boxes(parcels, windows).select(
        "window_id", "n_contained", "n_meeting"
    )


def county_point_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landmarks inside each county and on its boundary, e.g. for a choropleth map."""
    landmarks = inputs.landmarks(spark, data_dir)
    counties = inputs.counties(spark, data_dir, "county_name")
    counts = window_totals.count_points_in_polygons(landmarks, counties, "county_id")
    return counts.select("county_id", "county_name", "n_inside", "n_on_edge")


def parcel_county_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each parcel to its containing county, or flag it as crossing a boundary or outside all counties."""
    parcels = repartition_for_parallelism(inputs.parcels(spark, data_dir))
    counties = inputs.counties(spark, data_dir)
    return assign_to_zones(
        parcels, counties, "parcel_id", "county_id"
    ).withColumnRenamed("n_zones", "n_counties")


def knn_join_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each query point to its five nearest landmarks, with no distance limit."""
    query_points = inputs.query_points(spark, data_dir)
    landmarks = inputs.landmarks(spark, data_dir)
    return nearest_join(query_points, landmarks, KNN_JOIN_K, "query_id", "point_id")


def approx_knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``knn_join_points``; each match is at most 25% farther than the true neighbour of that rank."""
    query_points = inputs.query_points(spark, data_dir)
    landmarks = inputs.landmarks(spark, data_dir)
    return nearest_join(
        query_points,
        landmarks,
        KNN_JOIN_K,
        "query_id",
        "point_id",
        KNN_APPROXIMATION_FACTOR,
    )


def nearest_polygon_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap every query point to its nearest parcel."""
    query_points = inputs.query_points(spark, data_dir)
    parcels = inputs.parcels(spark, data_dir)
    return snap_to_nearest(query_points, parcels, "query_id", "parcel_id")


def join_grid_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the landmark-window join with no grid and each grid type; results match but partition skew differs."""
    landmarks = inputs.landmarks(spark, data_dir)
    windows = inputs.postal_windows(spark, data_dir)
    comparison = compare_grids(
        landmarks, windows, "point_id", "window_id", COMPARED_PARTITIONS
    )
    return comparison.drop("seconds").withColumnRenamed(
        "max_cell_shapes", "max_cell_points"
    )


def partition_once_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write landmarks partitioned by grid cell once, then join them to postal windows, districts and query circles."""
    folder = work_folder(spark, "gridded-store")
    try:
        GriddedStore.write(
            inputs.landmarks(spark, data_dir),
            "point_id",
            "rtree",
            STORED_PARTITIONS,
            folder,
        )
    except TooFewShapesError as error:
        log.error("nothing is stored: %s", error)
        return create_local_table(
            spark, [], "layer string, shape_id bigint, point_id bigint"
        )
    store = GriddedStore.open(spark, folder)
    boxes = materialize(inputs.postal_windows(spark, data_dir))
    districts = inputs.districts(spark, data_dir)
    query_points = inputs.query_points(spark, data_dir)

    def build_layer_result(
        layer: str, shapes: DataFrame, id_column: str, pairs: DataFrame
    ) -> DataFrame:
        pairs = materialize(pairs.select(id_column, "point_id"))
        unmatched = shapes.select(id_column).join(
            pairs.select(id_column).distinct(), id_column, "left_anti"
        )
        combined = pairs.unionByName(unmatched, allowMissingColumns=True)
        return combined.selectExpr(
            f"'{layer}' AS layer", f"{id_column} AS shape_id", "point_id"
        )

    layer_results = [
        build_layer_result("box", boxes, "window_id", store.join(boxes)),
        build_layer_result("polygon", districts, "district_id", store.join(districts)),
        build_layer_result(
            "circle",
            query_points,
            "query_id",
            store.distance_join(query_points, NEAR_RADIUS),
        ),
    ]
    return reduce(DataFrame.union, layer_results)


def polygon_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geometry, area and fraction of parcel area for each parcel-district intersection."""
    parcels = repartition_for_parallelism(inputs.parcels(spark, data_dir))
    districts = inputs.districts(spark, data_dir)
    return overlay(parcels, districts, "parcel_id", "district_id").filter(
        f"share > {MIN_OVERLAP_FRACTION}"
    )
