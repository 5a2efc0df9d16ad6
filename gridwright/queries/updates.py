"""Incremental and streaming queries. Each replays the full input history and returns the final table state."""

from pyspark.sql import DataFrame, SparkSession

from gridwright import taxi
from gridwright.jobs.trip_merge import (
    CurrentCellCounts,
    CurrentTrips,
    split_into_batches,
)
from gridwright.operators.layers import as_points
from gridwright.operators.zones import Geofences, ZoneMap
from gridwright.plans.checkpoints import work_folder
from gridwright.plans.shaping import repartition_for_parallelism
from gridwright.queries import inputs
from gridwright.sources.catalog import read_table
from gridwright.streaming import trip_counts
from gridwright.streaming.feeds import replay_lines, replay_table
from gridwright.streaming.geofence import geofence_points

NUM_BATCHES = 3


def trips_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert trips in batches, applying corrections and dropping duplicates to keep one current row per trip."""
    table = CurrentTrips(spark, work_folder(spark, "current-trips"))
    for batch_label, batch in split_into_batches(
        inputs.trips(spark, data_dir), NUM_BATCHES
    ):
        table.merge(batch_label, batch)
    return table.read()


def cell_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update trip counts per cell and date from each batch's new and corrected trips."""
    table = CurrentCellCounts(spark, work_folder(spark, "current-counts"))
    for batch_label, batch in split_into_batches(
        inputs.trips(spark, data_dir), NUM_BATCHES
    ):
        table.merge(batch_label, batch)
    return table.read()


def stream_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pick-ups per cell and date from a stream of raw trip files."""
    folder = work_folder(spark, "stream-trip-files")
    lines = replay_lines(read_table(spark, data_dir, "trip_lines"), folder, NUM_BATCHES)
    return trip_counts.count_trip_lines(lines, folder)


def stream_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct trips per cell and hour from a stream that contains duplicate events."""
    folder = work_folder(spark, "stream-distinct-trips")
    return trip_counts.count_distinct_trips(
        _replay_trip_stream(spark, data_dir, folder), folder
    )


def stream_zone_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streaming pick-ups per zone and hour, with events over two hours late counted separately."""
    folder = work_folder(spark, "stream-zone-hours")
    zones = ZoneMap(inputs.taxi_zones(spark, data_dir), "zone_id")
    return trip_counts.count_zone_hours(
        _replay_trip_stream(spark, data_dir, folder), zones, folder
    )


def stream_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top 50 hot spot cells after each micro-batch of trips and return the final list."""
    folder = work_folder(spark, "stream-hotspots")
    pickups = taxi.pickups(_replay_trip_stream(spark, data_dir, folder))
    hot_spots = trip_counts.publish_hot_spots(
        pickups, taxi.study_layout(), taxi.REPORTED_HOT_SPOTS, folder
    )
    return hot_spots.withColumnsRenamed({"step": "day", "value": "n_trips"})


def stream_geofence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the districts that contain each query point in a stream."""
    folder = work_folder(spark, "stream-geofence")
    points = as_points(
        replay_table(
            read_table(spark, data_dir, "query_points"), "query_id", folder, NUM_BATCHES
        )
    )
    districts = Geofences(
        repartition_for_parallelism(inputs.districts(spark, data_dir)), "district_id"
    )
    return geofence_points(points, "query_id", districts, folder).toDF(
        "query_id", "n_districts", "district_ids"
    )


def _replay_trip_stream(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    trip_events = inputs.trips(spark, data_dir).select(
        "trip_id", "received_ts", "pickup_ts", "pickup_lon", "pickup_lat"
    )
    return replay_table(trip_events, "received_ts", folder, NUM_BATCHES)
