"""Streaming trip count aggregations.

Events can arrive days late and must still be counted, so a watermark cannot be used to evict state.
To avoid unbounded executor state, totals are stored in tables and each micro-batch rewrites only
the affected partitions. The exception is the cube, whose size is fixed.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from gridwright.hotspots.cube import Cube, CubeLayout, grid_cell_columns
from gridwright.hotspots.scores import top_k_hotspots
from gridwright.jobs.trip_merge import daily_count_table, daily_pickup_deltas
from gridwright.operators.zones import ZoneMap
from gridwright.plans.checkpoints import materialize
from gridwright.plans.limits import shuffle_partitions, task_rows
from gridwright.sources.batch_tables import (
    AppendTable,
    CountTable,
    KeyedTable,
    SnapshotTable,
    month_partition,
)
from gridwright.sources.lines import LINE_SCHEMA, number_within_files
from gridwright.sources.trip_files import parse_pickups, get_malformed_lines
from gridwright.streaming.feeds import run_batches
from gridwright.taxi import CELLS_PER_DEGREE, pickups

LATENESS_THRESHOLD = "2 HOURS"

_CELL_HOUR_SCHEMA = "cx int, cy int, hour_start timestamp_ntz"
_ZONE_HOUR_SCHEMA = "zone_id bigint, hour_start timestamp_ntz"
_HOT_SPOT_SCHEMA = "place int, cx int, cy int, step int, value bigint, z double"


def count_trip_lines(
    lines: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Count pickups per cell and date in ``output_dir/counts``; write malformed lines to ``output_dir/quarantine``."""
    spark = lines.sparkSession
    counts = daily_count_table(spark, f"{output_dir}/counts")
    quarantine = AppendTable(spark, f"{output_dir}/quarantine", LINE_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        parsed_df = number_within_files(batch_df, parse_pickups)
        quarantine.commit(batch_label, get_malformed_lines(parsed_df))
        counts.add(batch_label, daily_pickup_deltas(parsed_df, weight=lit(1)))

    run_batches(lines, output_dir, process_batch, interval)
    return counts.read()


def count_distinct_trips(
    trips: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Count distinct trips per cell and hour in ``output_dir/counts``.

    Trips are deduplicated against ``output_dir/seen``, regardless of how late a duplicate arrives.
    """
    spark = trips.sparkSession
    seen_trips = KeyedTable(
        spark, f"{output_dir}/seen", f"trip_id bigint, {_CELL_HOUR_SCHEMA}"
    )
    counts = CountTable(
        spark,
        f"{output_dir}/counts",
        _CELL_HOUR_SCHEMA,
        ["n_trips"],
        month_partition("hour_start"),
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        seen_trips.update(
            batch_label,
            batch_df.distinct(),
            lambda incoming, existing: incoming.join(
                existing, batch_df.columns, "left_anti"
            ),
        )
        counts.add(
            batch_label,
            seen_trips.read_batch(batch_label).withColumn("n_trips", lit(1)),
        )

    pickup_events = pickups(trips).select(
        "trip_id", *grid_cell_columns(CELLS_PER_DEGREE), _truncate_to_hour("time")
    )
    run_batches(pickup_events, output_dir, process_batch, interval)
    return counts.read()


def count_zone_hours(
    trips: DataFrame, zones: ZoneMap, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Count on-time and late events per zone and hour in ``output_dir/counts``.

    Late events are also appended to ``output_dir/late``.
    """
    spark = trips.sparkSession
    is_late = expr(f"received_ts > pickup_ts + INTERVAL {LATENESS_THRESHOLD}")
    counters = {"n_on_time": (~is_late).cast("int"), "n_late": is_late.cast("int")}
    counts = CountTable(
        spark,
        f"{output_dir}/counts",
        _ZONE_HOUR_SCHEMA,
        list(counters),
        month_partition("hour_start"),
    )
    late_events = AppendTable(
        spark, f"{output_dir}/late", f"{trips.schema.toDDL()}, zone_id bigint"
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        zoned_df = materialize(
            zones.label(batch_df, "pickup_lon", "pickup_lat", "zone_id").filter(
                "zone_id IS NOT NULL"
            )
        )
        late_events.commit(batch_label, zoned_df.filter(is_late))
        counts.add(
            batch_label,
            zoned_df.withColumns(counters).select(
                "zone_id", _truncate_to_hour("pickup_ts"), *counters
            ),
        )

    run_batches(
        trips.filter("pickup_ts IS NOT NULL"), output_dir, process_batch, interval
    )
    return counts.read()


def publish_hot_spots(
    events: DataFrame,
    layout: CubeLayout,
    k: int,
    output_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Aggregate events into a cube held in streaming state.

    Each micro-batch overwrites ``output_dir/hottest`` with the cube's top ``k`` hotspots.
    """
    spark = events.sparkSession
    hotspots = SnapshotTable(spark, f"{output_dir}/hottest", _HOT_SPOT_SCHEMA)

    def process_batch(cell_counts: DataFrame, batch_label: str) -> None:
        hotspots.commit(
            batch_label, top_k_hotspots(Cube.from_counts(cell_counts, layout.axes), k)
        )

    n_cells = math.prod(map(len, layout.axes))
    state_partitions = min(
        math.ceil(n_cells / task_rows(spark)), shuffle_partitions(spark)
    )
    run_batches(
        layout.count(events),
        output_dir,
        process_batch,
        interval,
        "complete",
        state_partitions,
    )
    return hotspots.read()


def _truncate_to_hour(time_column: str) -> Column:
    """Truncate a wall-clock timestamp to the hour, avoiding the session time zone conversion of ``date_trunc``."""
    return expr(
        f"timestampadd(HOUR, hour({time_column}), CAST(date({time_column}) AS timestamp_ntz)) AS hour_start"
    )
