"""End-to-end CLI tests that run every job on small synthetic input files."""

import random
from datetime import datetime

import pytest

from gridwright import cli
from gridwright.jobs.trip_ingest import TripLoader
from gridwright.jobs.trip_merge import CurrentTrips, daily_count_table
from gridwright.queries.index import all_queries
from gridwright.sources.files import read_latest
from tests.helpers import TRIP_HEADER, make_trip_line, collect_sorted_tuples

FILES = {
    "points.tsv": "a\t1\t1\nb\t1.0\t1e0\nc\t5\t5\nd\tnowhere\t\ne\t-3\t2\n",
    "windows.csv": "0,0,2,2\n2,2,0,0\n-4,0,6,6\n8,8,9,9\n",
    "polygons.wkt": "POLYGON ((0 0, 6 0, 0 6, 0 0))\n",
}
POINT_ARGS = "--kind points --format tsv --offset 1"


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that uses the test session and expands ``@`` to the input directory."""
    monkeypatch.setattr(cli, "build_session", lambda name, master: spark)
    rng = random.Random(1)
    trips = [
        make_trip_line(
            datetime(2015, 1, rng.randint(1, 9)),
            rng.gauss(-74, 0.02),
            rng.gauss(40.7, 0.02),
        )
        for _ in range(900)
    ]
    for name, text in {
        **FILES,
        "trips.csv": "\n".join([TRIP_HEADER, *trips, "cut,off", TRIP_HEADER]),
    }.items():
        (tmp_path / name).write_text(text)
    return lambda command: cli.main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()]
    )


@pytest.fixture
def written(spark, tmp_path):
    return lambda name, *columns: collect_sorted_tuples(
        read_latest(spark, f"{tmp_path}/out", name), *columns
    )


@pytest.mark.parametrize(
    "command",
    [
        "",
        "hotspots only-one-path",
        "load in out --kind points --format shapefile",
        "load in out --kind points --partitions 0",
        "join a b out --kind boxes --grid-type honeycomb",
        "query in out --name no_such_query",
    ],
)
def test_invalid_arguments_print_usage(command, capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(command.split())
    assert "usage: gridwright" in capsys.readouterr().err


def test_hotspot_report_is_single_file_overwritten_on_rerun(
    run, written, tmp_path, caplog
):
    run("hotspots @/trips.csv @/out --whole-numbers")
    previous_report = (tmp_path / "out" / "hotspots.csv").read_text()
    (tmp_path / "out" / "notes.txt").write_text("not written by the job")
    run("hotspots @/trips.csv @/out")

    report = (tmp_path / "out" / "hotspots.csv").read_text()
    rows = [tuple(map(float, line.split(","))) for line in report.splitlines()]
    assert report != previous_report
    assert len(rows) == 50
    assert rows == sorted(rows, key=lambda row: -row[3])
    assert rows[0][:2] == pytest.approx((4070, -7400), abs=2)
    assert written("quarantine", "line_id", "line_text") == [(902, "cut,off")]
    assert (tmp_path / "out" / "notes.txt").exists()
    assert "found 50 hot spots in" in caplog.text


def test_range_and_nearest(run, written, caplog):
    run(f"in-range @/points.tsv @/out {POINT_ARGS} --partitions 3 --window 2 2 -3 0")
    assert written("matches", "line_id") == [(1,), (2,), (5,)]
    assert written("quarantine", "line_id", "user_data") == [(4, "d\tnowhere\t")]
    assert "3 shapes match" in caplog.text
    run(f"nearest @/points.tsv @/out {POINT_ARGS} --point 4 4 -k 2")
    assert written("nearest", "place", "line_id") == [(1, 3), (2, 1)]


def test_spatial_store_queries(run, written):
    with pytest.raises(FileNotFoundError):
        run("stored-range @/out/store @/out --window 0 0 2 2")
    run(f"store @/points.tsv @/out {POINT_ARGS} --partitions 2")
    run("stored-range @/out/store @/out --window 0 0 2 2 --window 0 0 5 5")
    assert written("matches", "window_no", "line_id") == [(0, 1), (1, 1), (1, 3)]
    run("stored-nearest @/out/store @/out --point -9 0 --point 9 9 -k 1")
    assert written("nearest", "query_no", "line_id") == [(0, 5), (1, 3)]


def test_joins(run, written, caplog):
    run(f"join @/points.tsv @/windows.csv @/out {POINT_ARGS} --grid-type rtree")
    assert written("members", "window_line_id", "line_id") == [
        (1, 1),
        (3, 1),
        (3, 3),
        (3, 5),
    ]
    assert "3 distinct windows" in caplog.text
    run(
        f"join @/points.tsv @/polygons.wkt @/out {POINT_ARGS} --windows-kind polygons --windows-format wkt"
    )
    assert written("members", "window_line_id", "x", "y") == [(1, 1, 1)]
    run(f"distance-join @/points.tsv @/windows.csv @/out {POINT_ARGS} --radius 5")
    assert written("members", "window_line_id", "line_id") == [
        (1, 1),
        (1, 5),
        (2, 1),
        (2, 3),
        (3, 5),
        (4, 3),
    ]


def test_join_with_prepartitioned_layer(run, written):
    run(
        f"partition @/points.tsv @/stored {POINT_ARGS} --grid-type equalgrid --partitions 2"
    )
    run("stored-join @/stored/cells @/windows.csv @/out")
    assert written("members", "window_line_id", "line_id") == [
        (1, 1),
        (3, 1),
        (3, 3),
        (3, 5),
    ]


def test_conversions(run, written):
    run("parts @/polygons.wkt @/out --format wkt")
    assert written("parts", "line_id", "kind", "max_x") == [(1, "polygon", 6)]
    run("to-geojson @/points.tsv @/exported --format tsv --offset 1")
    run("load @/exported/geojson @/out --kind points --format geojson")
    assert written("points", "x", "y") == [(-3, 2), (1, 1), (1, 1), (5, 5)]


def test_trip_tables(spark, run, tmp_path, data_root):
    run("ingest-trips @/trips.csv @/loaded")
    assert TripLoader(spark, str(tmp_path / "loaded")).trips().count() == 900
    run("watch-trips @/trip*.csv @/watched")
    counts = daily_count_table(spark, str(tmp_path / "watched" / "counts")).read()
    assert sum(row.n_trips for row in counts.collect()) == 900

    batch_path = data_root / "sf0.001" / "taxi_trips.parquet"
    run(f"merge-trips {batch_path} @/merged --label first")
    ids = spark.read.parquet(str(batch_path)).select("trip_id").distinct()
    assert collect_sorted_tuples(
        CurrentTrips(spark, str(tmp_path / "merged")).read(), "trip_id"
    ) == collect_sorted_tuples(ids)


def test_named_queries_are_documented_and_runnable(run, written, data_root):
    assert all(query.__doc__ for query in all_queries().values())
    run(f"query {data_root / 'sf0.001'} @/out --name layer_extents")
    assert written("layer_extents", "layer") == [
        ("boxes",),
        ("circles",),
        ("points",),
        ("polygons",),
    ]
