"""Loaders that read the standard tables as layers, and shared query parameters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gridwright.geometry import Box, Point
from gridwright.operators.layers import CORNERS, as_boxes, as_points, as_polygons
from gridwright.sources.catalog import read_table
from gridwright.sources.lines import write_numbered_lines
from gridwright.sources.shape_files import TextSource, unpack_archive

# Default query window, query point and number of nearest neighbours to return.
WINDOW = Box(min_x=-90.01, min_y=30.01, max_x=-80.01, max_y=40.01)
QUERY_POINT = Point(x=-84.01, y=34.01)
NEIGHBOURS = 1000
# In degrees; about 100 metres.
NEAR_RADIUS = 1 / 1024
DELIMITED = ("csv", "tsv")


def landmarks(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return as_points(
        read_table(spark, data_dir, "landmarks").select(
            "point_id", "x", "y", *extra_cols
        )
    )


def query_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_points(read_table(spark, data_dir, "query_points"))


def feature_boxes(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return as_boxes(
        read_table(spark, data_dir, "feature_boxes").select(
            "box_id", *CORNERS, *extra_cols
        )
    )


def postal_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and deduplicate the postal windows. Rows that share an ID are exact duplicates."""
    return as_boxes(read_table(spark, data_dir, "postal_boxes")).distinct()


def parcels(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return as_polygons(
        read_table(spark, data_dir, "parcels").select("parcel_id", "rings", *extra_cols)
    )


def districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_polygons(
        read_table(spark, data_dir, "districts").select("district_id", "rings")
    )


def counties(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return as_polygons(
        read_table(spark, data_dir, "counties").select(
            "county_id", "rings", *extra_cols
        )
    )


def taxi_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_polygons(
        read_table(spark, data_dir, "taxi_zones").select("zone_id", "rings")
    )


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trips")


def restore_map_files(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    layers: Sequence[str],
    formats: Sequence[str],
) -> list[TextSource]:
    """Restore the archived map files matching ``formats`` and ``layers`` (all layers if empty) into ``folder``."""
    condition = col("file_format").isin(*formats) & (
        col("layer").isin(*layers) if layers else lit(True)
    )
    lines = read_table(spark, data_dir, "geo_lines").filter(condition)
    return unpack_archive(
        lines, folder, f"{layers[0] if layers else 'map'}_files", empty_as=formats[0]
    )


def restore_trip_files(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Restore the archived trip files into ``folder``, as numbered lines, and return their path."""
    return write_numbered_lines(
        read_table(spark, data_dir, "trip_lines"), folder, "trip_files"
    )
