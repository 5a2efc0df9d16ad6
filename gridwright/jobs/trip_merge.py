"""Upsert batches of trip reports into a table of current trips and incrementally update cell counts."""

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_date

from gridwright.hotspots.cube import grid_cell_columns
from gridwright.sources.batch_tables import CountTable, KeyedTable, month_partition
from gridwright.taxi import CELLS_PER_DEGREE, pickups

# Order matters: reports for the same trip are compared on these columns in turn, and the greatest is current.
_REPORT_COLUMN_TYPES = {
    "received_ts": "timestamp_ntz",
    "pickup_ts": "timestamp_ntz",
    "pickup_lon": "double",
    "pickup_lat": "double",
    "fare_amount": "double",
}


def split_into_batches(
    reports: DataFrame, max_batches: int
) -> Iterator[tuple[str, DataFrame]]:
    """Split reports by ``received_ts`` into at most ``max_batches`` labelled date ranges, oldest first."""
    received_date = to_date("received_ts")
    min_date, max_date = reports.agg(F.min(received_date), F.max(received_date)).first()
    n_days = (max_date - min_date).days + 1 if min_date else 0
    day_offsets = sorted({n_days * i // max_batches for i in range(max_batches + 1)})
    for start, stop in zip(day_offsets, day_offsets[1:]):
        date_range = min_date + timedelta(start), min_date + timedelta(stop - 1)
        yield f"{date_range[0]}_{date_range[1]}", reports.filter(
            received_date.between(*date_range)
        )


class CurrentTrips:
    """The latest report for each ``trip_id``, regardless of arrival order, batching or replays.

    Each batch stores only a changelog: ``change`` is 1 if a report became current and -1 if it was superseded.
    Compaction drops superseded reports.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = ", ".join(
            [
                "trip_id bigint",
                *map(" ".join, _REPORT_COLUMN_TYPES.items()),
                "change int",
            ]
        )
        self._table = KeyedTable(spark, f"{folder}/trips", schema, _compact_changelog)

    @property
    def labels(self) -> list[str]:
        return self._table.labels

    def merge(self, label: str, batch: DataFrame) -> None:
        """Upsert a batch of trip reports, looking up only the trip ids in that batch."""
        self._table.update(
            label, _latest_report_per_trip(batch, "offered"), _compute_changes
        )

    def read(self) -> DataFrame:
        return _compact_changelog(self._table.read()).drop("change")

    def changes(self, label: str) -> DataFrame:
        """Return the reports that a batch made current or superseded."""
        return self._table.read_batch(label)


class CurrentCellCounts:
    """Current trip counts per cell and pick-up date, maintained incrementally from each batch's changelog."""

    def __init__(self, spark: SparkSession, folder: str):
        self.trips = CurrentTrips(spark, folder)
        self._counts = daily_count_table(spark, f"{folder}/counts")

    def merge(self, label: str, batch: DataFrame) -> None:
        """Apply a batch, and replay any batches that an interrupted run committed to the trips but not the counts."""
        self.trips.merge(label, batch)
        for pending_label in self.trips.labels[len(self._counts.labels) :]:
            self._counts.add(
                pending_label,
                daily_pickup_deltas(
                    self.trips.changes(pending_label), weight=col("change")
                ),
            )

    def read(self) -> DataFrame:
        return self._counts.read().filter("n_trips > 0")


def daily_count_table(spark: SparkSession, folder: str) -> CountTable:
    """Return the table of trip counts per cell and pick-up date, partitioned by month."""
    return CountTable(
        spark,
        folder,
        "cx int, cy int, pickup_date date",
        ["n_trips"],
        month_partition("pickup_date"),
    )


def daily_pickup_deltas(trips: DataFrame, weight: Column) -> DataFrame:
    """Convert trips that start in the study area into deltas for a ``daily_count_table``."""
    pickup_date = to_date("time").alias("pickup_date")
    return pickups(trips).select(
        *grid_cell_columns(CELLS_PER_DEGREE), pickup_date, weight.alias("n_trips")
    )


def _latest_report_per_trip(reports: DataFrame, alias: str) -> DataFrame:
    return reports.groupBy("trip_id").agg(
        F.max(struct(*_REPORT_COLUMN_TYPES)).alias(alias)
    )


def _compact_changelog(log: DataFrame) -> DataFrame:
    return _latest_report_per_trip(log.filter("change = 1"), "report").select(
        "trip_id", "report.*", lit(1).alias("change")
    )


def _compute_changes(offered: DataFrame, stored: DataFrame) -> DataFrame:
    return (
        offered.join(_latest_report_per_trip(stored, "former"), "trip_id", "left")
        .filter("former IS NULL OR offered > former")
        .selectExpr("trip_id", "stack(2, offered, 1, former, -1) AS (report, change)")
        .filter("report IS NOT NULL")
        .select("trip_id", "report.*", "change")
    )
