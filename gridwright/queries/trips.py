"""Taxi trip aggregations by zone and location."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, to_date, try_divide, zeroifnull

from gridwright import taxi
from gridwright.functions.numbers import finite_or_zero
from gridwright.hotspots.areas import heat_map, score_zones
from gridwright.hotspots.cube import grid_cell_columns
from gridwright.operators.followers import time_to_first_follower
from gridwright.operators.layers import as_points
from gridwright.operators.sketches import estimate_positions, position_sketches
from gridwright.operators.zones import ZoneMap
from gridwright.plans.checkpoints import work_folder
from gridwright.queries import inputs
from gridwright.sources.files import write_table

MAX_PICKUP_WAIT = timedelta(minutes=5)
HEAT_MAP_CELLS_PER_DEGREE = 1000
HEAT_MAP_DOWNSAMPLE_FACTORS = (1, 10, 100)


def zone_daily_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, passengers and fares by pick-up zone and date; unmatched trips are kept under a null zone."""
    trips = inputs.trips(spark, data_dir).filter("pickup_ts IS NOT NULL")
    trips_with_zone = _zone_map(spark, data_dir).label(
        trips, "pickup_lon", "pickup_lat", "zone_id"
    )
    return trips_with_zone.groupBy(
        "zone_id", to_date("pickup_ts").alias("pickup_date")
    ).agg(
        count("*").alias("n_trips"),
        F.sum(zeroifnull("passenger_count")).alias("passengers"),
        F.sum(finite_or_zero("fare_amount")).alias("fares"),
    )


def zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix between zones, with each flow's share of the trips from its origin."""
    zones = _zone_map(spark, data_dir)
    with_origin = zones.label(
        inputs.trips(spark, data_dir), "pickup_lon", "pickup_lat", "from_zone_id"
    )
    with_destination = zones.label(
        with_origin.filter("from_zone_id IS NOT NULL"),
        "dropoff_lon",
        "dropoff_lat",
        "to_zone_id",
    )
    flows = (
        with_destination.groupBy("from_zone_id", "to_zone_id")
        .agg(count("*").alias("n_trips"))
        .dropna()
    )
    return flows.withColumn(
        "share",
        col("n_trips") / F.sum("n_trips").over(Window.partitionBy("from_zone_id")),
    )


def zone_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Getis-Ord Gi* score of pick-ups per zone, treating zones that touch as neighbours."""
    points = as_points(inputs.trips(spark, data_dir), "pickup_lon", "pickup_lat")
    scores = score_zones(points, inputs.taxi_zones(spark, data_dir), "zone_id")
    return scores.selectExpr(
        "zone_id", "value AS n_trips", "block_cells AS n_neighbours", "z"
    )


def pickups_after_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the drop-offs per cell followed by a nearby pick-up within five minutes, and compute the mean wait."""
    trips = inputs.trips(spark, data_dir).withColumnRenamed("trip_id", "owner")
    waits = time_to_first_follower(
        taxi.dropoffs(trips), taxi.pickups(trips), inputs.NEAR_RADIUS, MAX_PICKUP_WAIT
    )
    matched_count = expr("sum(IF(wait IS NULL, 0, copies))")
    return waits.groupBy(*grid_cell_columns(taxi.CELLS_PER_DEGREE)).agg(
        F.sum("copies").alias("n_dropoffs"),
        matched_count.alias("n_followed"),
        try_divide(expr("sum(wait * copies)"), matched_count).alias("mean_wait"),
    )


def pickup_heatmap_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pick-ups on three nested grids for a zoomable heat map."""
    levels = heat_map(
        taxi.places(inputs.trips(spark, data_dir)),
        HEAT_MAP_CELLS_PER_DEGREE,
        HEAT_MAP_DOWNSAMPLE_FACTORS,
    )
    return levels.withColumnsRenamed(
        {"cells_per_unit": "cells_per_degree", "value": "n_trips"}
    )


def approx_distinct_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct pick-up positions per date and overall from one stored sketch per date."""
    pickups = taxi.pickups(inputs.trips(spark, data_dir))
    sketches = position_sketches(pickups, to_date("time").alias("pickup_date"))
    stored_sketches = write_table(
        sketches, work_folder(spark, "position-sketches"), "sketches"
    )
    daily = estimate_positions(
        stored_sketches, col("pickup_date").cast("string").alias("period")
    )
    overall = estimate_positions(stored_sketches).select(lit("all"), "*")
    return daily.union(overall).withColumnRenamed("n_points", "n_trips")


def _zone_map(spark: SparkSession, data_dir: str) -> ZoneMap:
    return ZoneMap(inputs.taxi_zones(spark, data_dir), "zone_id")
