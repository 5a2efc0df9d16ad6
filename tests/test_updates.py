"""Tests for incremental tables and their ingestion jobs: duplicates, late data, failures and restarts.

All trips and malformed lines are synthetic.
"""

import math
from contextlib import contextmanager
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from gridwright import taxi
from gridwright.jobs.trip_ingest import TripLoader
from gridwright.jobs.trip_merge import (
    CurrentCellCounts,
    CurrentTrips,
    split_into_batches,
)
from gridwright.operators.zones import Geofences, ZoneMap
from gridwright.plans.shaping import create_local_table
from gridwright.queries import inputs, updates_sql
from gridwright.sources.batch_tables import (
    COMPACTION_FAN_IN,
    AppendTable,
    CountTable,
    id_range_partition,
)
from gridwright.sources.files import read_latest, write_table
from gridwright.streaming import trip_counts
from gridwright.streaming.feeds import read_line_stream
from gridwright.streaming.geofence import geofence_points
from tests.helpers import (
    TRIP_HEADER,
    assert_same_rows,
    make_polygons,
    rectangle,
    sql_rows,
    make_trip_line,
    collect_sorted_tuples,
)

REPORT_SCHEMA = """trip_id bigint, received_ts timestamp_ntz, pickup_ts timestamp_ntz,
    pickup_lon double, pickup_lat double, fare_amount double"""
NOON = datetime(2015, 1, 10, 12)
WEST, EAST, LATITUDE = -74.005, -73.905, 40.705


def report(trip_id, hours_late=0, lon=WEST, fare=10.0):
    return trip_id, NOON + timedelta(hours=hours_late), NOON, lon, LATITUDE, fare


@contextmanager
def stopping_at(table, label, after_commit):
    """Inject a failure just before or after `table` commits batch `label`, and assert that the block raises it."""
    original_commit = AppendTable.commit

    def failing_commit(self, batch_label, *args):
        should_fail = self.folder.endswith(table) and batch_label == label
        if after_commit or not should_fail:
            original_commit(self, batch_label, *args)
        if should_fail:
            raise InterruptedError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(AppendTable, "commit", failing_commit)
        yield


class ParquetStreamSource:
    """A directory-backed streaming source that reads one Parquet file per micro-batch."""

    def __init__(self, spark, folder, schema):
        self.spark = spark
        self.folder = str(folder / "feed")
        self.schema = schema

    def send(self, *rows):
        create_local_table(self.spark, rows, self.schema).coalesce(1).write.mode(
            "append"
        ).parquet(self.folder)

    def stream(self):
        return (
            self.spark.readStream.schema(self.schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(self.folder)
        )


def test_rerun_replaces_table_atomically(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path), "numbers")
    (tmp_path / "numbers" / "notes.txt").write_text("not written by the job")
    with pytest.raises(PySparkException):
        write_table(
            spark.range(9).filter("assert_true(id < 8) IS NULL"),
            str(tmp_path),
            "numbers",
        )
    assert read_latest(spark, str(tmp_path), "numbers").count() == 3
    write_table(spark.range(5), str(tmp_path), "numbers")
    assert read_latest(spark, str(tmp_path), "numbers").count() == 5
    assert (tmp_path / "numbers" / "notes.txt").exists()


def test_batch_commits_are_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    table.commit("a", spark.range(3))
    with pytest.raises(PySparkException):
        table.commit("b", spark.range(3, 9).filter("assert_true(id < 8) IS NULL"))
    table = AppendTable(spark, str(tmp_path), "id bigint")
    assert (table.labels, table.read().count()) == (["a"], 3)
    for label in ("b", "a", "b"):
        table.commit(label, spark.range(3, 9))
    assert collect_sorted_tuples(table.read()) == [(n,) for n in range(9)]


def test_count_table_rewrites_only_changed_partitions(spark, tmp_path):
    table = CountTable(spark, str(tmp_path), "id bigint", ["n"], col("id"))
    table.add("all", spark.range(20).withColumn("n", lit(1)))
    table.add("one", spark.range(1).withColumn("n", lit(5)))
    assert collect_sorted_tuples(table.read_batch("one")) == [(0, 6)]
    assert collect_sorted_tuples(table.read()) == [
        (0, 6),
        *((n, 1) for n in range(1, 20)),
    ]


@pytest.mark.parametrize("order", ["abc", "cbab"])
def test_merge_keeps_latest_report_regardless_of_batch_order(spark, tmp_path, order):
    batches = {
        "a": [report(1), report(2, fare=None), report(1 << 40)],
        "b": [report(1, 30, lon=None), report(2, fare=-1.0), report(3), report(3)],
        "c": [report(1, 5, lon=EAST), report(3, fare=math.inf), report(-7)],
    }
    for index, name in enumerate(order):
        CurrentTrips(spark, str(tmp_path)).merge(
            f"{name}{index}", create_local_table(spark, batches[name], REPORT_SCHEMA)
        )
    expected = [
        report(-7),
        report(1, 30, lon=None),
        report(2, fare=-1.0),
        report(3, fare=math.inf),
        report(1 << 40),
    ]
    assert collect_sorted_tuples(CurrentTrips(spark, str(tmp_path)).read()) == expected


def test_merge_writes_only_changed_rows(spark, tmp_path):
    table = CurrentTrips(spark, str(tmp_path))
    for label, reports in (
        ("all", map(report, range(5000))),
        ("one", [report(7, 1)]),
        ("again", [report(8)]),
    ):
        table.merge(label, create_local_table(spark, reports, REPORT_SCHEMA))
    assert collect_sorted_tuples(table.changes("one")) == [
        (*report(7), -1),
        (*report(7, 1), 1),
    ]
    assert table.changes("again").isEmpty() and table.read().count() == 5000


def test_daily_replay_matches_reference_sql_and_compacts_files(
    spark, data_root, tmp_path
):
    table = CurrentTrips(spark, str(tmp_path))
    for label, batch_df in split_into_batches(
        inputs.trips(spark, str(data_root / "sf0.001")), 366
    ):
        table.merge(label, batch_df)
    current_df = CurrentTrips(spark, str(tmp_path)).read()
    assert_same_rows(
        current_df.collect(), sql_rows(data_root / "sf0.001", updates_sql.CURRENT_TRIPS)
    )
    assert (
        len(table.labels) >= 31
        and len(current_df.inputFiles())
        <= len(table.labels) // COMPACTION_FAN_IN + COMPACTION_FAN_IN
    )


def test_id_ranges_map_to_distinct_increasing_partitions(spark):
    ids = [-(1 << 63), -1, 0, *(1 << bit for bit in range(22, 63)), (1 << 63) - 1]
    partitions = [
        partition
        for _, partition in collect_sorted_tuples(
            create_local_table(spark, zip(ids), "id bigint").select(
                "id", id_range_partition("id")
            )
        )
    ]
    assert partitions == sorted(set(partitions))


def test_compaction_preserves_counts(spark, tmp_path):
    for batch_id in range(COMPACTION_FAN_IN + 1):
        table = CountTable(spark, str(tmp_path), "id bigint", ["n"], col("id"))
        table.add(
            str(batch_id),
            create_local_table(spark, [(batch_id % 3, 1)], "id bigint, n bigint"),
        )
    assert collect_sorted_tuples(table.read()) == [(0, 3), (1, 3), (2, 3)]


def test_corrected_trip_is_retracted_from_old_cell_after_restart(spark, tmp_path):
    def merge_reports(label, *reports):
        table = CurrentCellCounts(spark, str(tmp_path))
        table.merge(label, create_local_table(spark, reports, REPORT_SCHEMA))
        return collect_sorted_tuples(table.read(), "cx", "n_trips")

    assert merge_reports("monday", report(1), report(2)) == [(-7401, 2)]
    with stopping_at("counts", "tuesday", after_commit=False):
        merge_reports("tuesday", report(1, 24, lon=EAST))
    assert merge_reports("tuesday", report(1, 24, lon=EAST)) == [(-7401, 1), (-7391, 1)]
    assert merge_reports("wednesday", report(1), report(2, 48, lon=0.0)) == [(-7391, 1)]


def test_trip_files_are_loaded_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "in box"
    valid_line = make_trip_line(NOON, WEST, LATITUDE)
    input_dir.mkdir()

    def load():
        return TripLoader(spark, str(tmp_path / "out")).load(str(input_dir))

    (input_dir / "a.csv").write_text(
        "\n".join(
            [
                TRIP_HEADER,
                valid_line,
                "cut,off",
                TRIP_HEADER,
                make_trip_line(NOON, 0, 0),
            ]
        )
    )
    assert (load(), load()) == (1, 0)
    (input_dir / "b[1].csv").write_text("\n".join([valid_line, TRIP_HEADER]))
    with stopping_at("files", "1", after_commit=False):
        load()
    assert load() == 1
    loader = TripLoader(spark, str(tmp_path / "out"))
    assert collect_sorted_tuples(loader.trips(), "load", "line_id", "pickup_date") == [
        (0, 2, NOON.date()),
        (2, 6, NOON.date()),
    ]
    assert collect_sorted_tuples(loader.quarantine(), "line_id", "status") == [
        (3, "unreadable"),
        (5, "outside"),
    ]


@pytest.mark.parametrize("after_commit", [False, True])
def test_streamed_files_are_counted_exactly_once(spark, tmp_path, after_commit):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    input_dir.mkdir()

    def run_stream():
        return collect_sorted_tuples(
            trip_counts.count_trip_lines(
                read_line_stream(spark, str(input_dir), 1), str(output_dir)
            )
        )

    for name in "ab":
        lines = [
            TRIP_HEADER,
            make_trip_line(NOON, WEST, LATITUDE),
            make_trip_line("2015-02-30 12:00:00", WEST, LATITUDE),
        ]
        (input_dir / f"{name}.csv").write_text("\n".join(lines))
    with stopping_at("counts", "stream-1", after_commit):
        run_stream()
    (input_dir / "c.csv").write_text(
        make_trip_line(datetime(2014, 3, 1), WEST, LATITUDE)
    )
    assert run_stream() == [
        (-7401, 4070, date(2014, 3, 1), 1),
        (-7401, 4070, NOON.date(), 2),
    ]
    assert collect_sorted_tuples(
        AppendTable(spark, str(output_dir / "quarantine"), "line_id bigint").read()
    ) == [(3,), (3,)]


def test_deduplicates_across_batches_and_restarts(spark, tmp_path):
    source = ParquetStreamSource(spark, tmp_path, REPORT_SCHEMA)
    source.send(report(1), report(1), report(2))
    source.send(report(2, 100), report(3))
    with stopping_at("counts", "stream-1", after_commit=False):
        trip_counts.count_distinct_trips(source.stream(), str(tmp_path))
    source.send(report(1, 5000), report(3, lon=EAST))
    counts_df = trip_counts.count_distinct_trips(source.stream(), str(tmp_path))
    assert collect_sorted_tuples(counts_df) == [
        (-7401, 4070, NOON, 3),
        (-7391, 4070, NOON, 1),
    ]


def test_late_reports_are_counted_and_stored_exactly_once(spark, tmp_path):
    source = ParquetStreamSource(spark, tmp_path, REPORT_SCHEMA)
    zones = ZoneMap(make_polygons(spark, [[rectangle(-75, 40, -74, 41)]]), "id")
    source.send(report(1, 2), report(2, 3), report(3, 3, lon=EAST))
    with stopping_at("counts", "stream-0", after_commit=False):
        trip_counts.count_zone_hours(source.stream(), zones, str(tmp_path))
    source.send(report(4), report(5, 200))
    assert collect_sorted_tuples(
        trip_counts.count_zone_hours(source.stream(), zones, str(tmp_path))
    ) == [(0, NOON, 2, 2)]
    assert collect_sorted_tuples(
        AppendTable(spark, str(tmp_path / "late"), REPORT_SCHEMA).read()
    ) == [report(2, 3), report(5, 200)]


def test_published_hot_spots_are_updated_after_restart(spark, tmp_path):
    source = ParquetStreamSource(spark, tmp_path, REPORT_SCHEMA)

    def run_stream():
        published_df = trip_counts.publish_hot_spots(
            taxi.pickups(source.stream()), taxi.study_layout(), 2, str(tmp_path)
        )
        return collect_sorted_tuples(published_df, "place", "cx", "value")

    source.send(report(1), report(2), report(3, lon=EAST))
    with stopping_at("hottest", "stream-0", after_commit=True):
        run_stream()
    source.send(report(4, lon=EAST), report(5, lon=EAST))
    assert run_stream() == [(1, -7391, 3), (2, -7401, 2)]


def test_geofencing_emits_each_point_exactly_once(spark, tmp_path):
    source = ParquetStreamSource(spark, tmp_path, "query bigint, x double, y double")
    geofences = Geofences(
        make_polygons(spark, [[rectangle(0, 0, 4, 4)], [rectangle(2, 2, 6, 6)]]), "id"
    )
    source.send((1, 3.0, 3.0), (2, 4.0, 4.0))
    with stopping_at("answers", "stream-0", after_commit=True):
        geofence_points(source.stream(), "query", geofences, str(tmp_path))
    source.send((3, 9.0, 9.0))
    result_df = geofence_points(source.stream(), "query", geofences, str(tmp_path))
    assert collect_sorted_tuples(result_df) == [
        (1, 2, (0, 1)),
        (2, 1, (1,)),
        (3, 0, ()),
    ]


def test_geofencing_matches_all_duplicate_polygons(spark, tmp_path):
    source = ParquetStreamSource(spark, tmp_path, "query bigint, x double, y double")
    geofences = Geofences(
        make_polygons(
            spark, [[rectangle(0, 0, 4, 4)]] * 100 + [[rectangle(2, 2, 6, 6)]]
        ),
        "id",
    )
    source.send((1, 3.0, 3.0), (2, 5.0, 5.0))
    result_df = geofence_points(source.stream(), "query", geofences, str(tmp_path))
    assert collect_sorted_tuples(result_df) == [
        (1, 101, tuple(range(101))),
        (2, 1, (100,)),
    ]
