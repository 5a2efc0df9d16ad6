"""Catalog of the standard input tables for the named queries, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from gridwright.geometry import RINGS_TYPE

_CORNERS_SCHEMA = "x1 double, y1 double, x2 double, y2 double"

SCHEMAS = {
    "taxi_trips": """trip_id bigint, vendor_code int, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz,
        passenger_count int, trip_miles double, pickup_lon double, pickup_lat double,
        dropoff_lon double, dropoff_lat double, fare_amount double, received_ts timestamp_ntz""",
    "trip_lines": "line_id bigint, file_name string, line_text string",
    "geo_lines": """line_id bigint, file_name string, layer string, file_format string,
        field_offset int, line_text string""",
    "landmarks": "point_id bigint, x double, y double, category string, user_data string",
    "query_points": "query_id bigint, x double, y double",
    "feature_boxes": f"box_id bigint, {_CORNERS_SCHEMA}, user_data string",
    "postal_boxes": f"window_id bigint, {_CORNERS_SCHEMA}",
    "parcels": f"parcel_id bigint, rings {RINGS_TYPE}, land_use string, user_data string",
    "districts": f"district_id bigint, rings {RINGS_TYPE}, user_data string",
    "counties": f"county_id bigint, county_name string, province string, rings {RINGS_TYPE}",
    "taxi_zones": f"zone_id bigint, zone_name string, borough string, rings {RINGS_TYPE}",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
