"""Tests for text file readers and writers. All malformed lines are synthetic."""

import gzip
import json
from contextlib import suppress

import pytest
from gridwright.geometry import BOUNDS, POSITION, Box, Point
from gridwright.jobs.file_queries import nearest_job, range_job
from gridwright.plans.shaping import create_local_table
from gridwright.sources import lines as text_lines
from gridwright.sources.files import read_latest
from gridwright.sources.lines import read_lines, write_numbered_lines
from gridwright.sources.shape_files import TextSource, export_geojson, load_layer
from gridwright.sources.shape_formats import parse_shapes
from tests import plain_parsers
from tests.helpers import make_points, session_settings, collect_sorted_tuples

SHAPE_COLUMNS = {"points": POSITION, "boxes": BOUNDS, "polygons": ("rings",)}
LONG_RING = [(n, n % 7) for n in range(20_000)] + [(0, 0)]

EDGE_CASE_WKT = [
    "POINT (1 2)",
    "  point(  -1.5e1   +.5 )  ",
    "POINT (1 2 3)",
    "POINT Z (1 2 3)",
    "POINT (1 2, 3 4)",
    "POINT (1e999 2)",
    "POINT (NaN 2)",
    "POINT (1.2.3 4)",
    "POINT (1 2) POINT (3 4)",
    "POINT (1 2",
    "POINT EMPTY",
    "CIRCLE (1 2)",
    "",
    "LINESTRING (3 1, 1 3)",
    "LINESTRING ((3 1, 1 3))",
    "LINESTRING (3 1, 1 3,)",
    "MULTIPOINT (3 1, 1 3)",
    "MULTIPOINT ((3 1), (1 3))",
    "MULTILINESTRING ((0 0, 4 0, 0 4, 0 0))",
    "POLYGON ((0 0, 4 0, 0 4, 0 0), (1 1, 2 1, 1 2, 1.0 1e0))",
    "POLYGON ((0 0, 4 0, 0 4, 1 1))",
    "POLYGON ((0 0, 4 0, 0 0))",
    "POLYGON (0 0, 4 0, 0 4, 0 0)",
    "MULTIPOLYGON (((0 0, 4 0, 0 4, 0 0)), ((7 7, 8 7, 7 8, 7 7)))",
    "GEOMETRYCOLLECTION (POINT (5 5), POINT EMPTY, LINESTRING (3 1, 1 3))",
    "GEOMETRYCOLLECTION EMPTY",
    f"POLYGON (({', '.join(f'{x} {y}' for x, y in LONG_RING)}))",
]
EDGE_CASE_GEOJSON = [
    '{"type":"Point","coordinates":[1,2]}',
    ' { "coordinates" : [ 1e-7, -0.30000000000000004, 9 ], "type" : "Point" } ',
    '{"type":"Point","coordinates":[1,2]} trailing',
    '{"type":"Point","coordinates":[1,2]},{}',
    '{"type":"Point","coordinates":[1,2]',
    '[{"type":"Point","coordinates":[1,2]}]',
    "{'type':'Point','coordinates':[1,2]}",
    '{"type":"point","coordinates":[1,2]}',
    '{"type":"Point","coordinates":["1","2"]}',
    '{"type":"Point","coordinates":[1]}',
    '{"type":"Point","coordinates":[1,null]}',
    '{"type":"Point","coordinates":[1,true]}',
    '{"type":"Point","coordinates":[1,NaN]}',
    '{"type":"Point","coordinates":[1,1e999]}',
    '{"type":"Point","coordinates":[[1,2]]}',
    '{"type":"Feature","properties":{"coordinates":[8,9]},"geometry":{"type":"Point","coordinates":[1,2]}}',
    '{"type":"Feature","properties":{"a":1,"a":2},"geometry":{"type":"Point","coordinates":[0.1,2e-3]}}',
    '{"type":"Polygon","a":1,"a":{"type":1,"type":2},"coordinates":[[[0,0],[4,0],[0,4],[0,0]]]}',
    '{"type":"GeometryCollection","geometries":[{"a":1,"a":2,"type":"Point","coordinates":[1,2]}]}',
    '{"type":"Point","a":1,"a":2,"coordinates":"[1,2]"}',
    '{"type":"Point","a":1,"a":tru,"coordinates":[1,2]}',
    '{"type":"Point","a":1,"a":2,"coordinates":[1,2]},{}',
    '{"type":"Feature","geometry":null}',
    '{"type":"FeatureCollection","features":[]}',
    '{"type":"LineString","coordinates":[]}',
    '{"type":"MultiLineString","coordinates":[[],[[3,1],[1,3]]]}',
    '{"type":"Polygon","coordinates":[[[0,0,5],[4,0],[0,4],[0,0,6]],[[1,1],[2,1],[1,2],[1.0,1]]]}',
    '{"type":"Polygon","coordinates":[[[0,0],[4,0],[0,4],[0,0]],[]]}',
    '{"type":"Polygon","coordinates":[[[0,0],[4,0],[0,4],[1,1]]]}',
    '{"type":"Polygon","coordinates":[]}',
    '{"type":"MultiPolygon","coordinates":[[[[0,0],[4,0],[0,4],[0,0]]]]}',
    '{"type":"GeometryCollection","geometries":[{"type":"Point","coordinates":[1,2]}]}',
    '{"type":"GeometryCollection","geometries":[{"type":"Point","coordinates":[1,2]},null]}',
    "",
    json.dumps({"type": "Polygon", "coordinates": [LONG_RING]}),
]


def expected_shape(kind, file_format, text):
    """Return the expected shape column values, or all None if the text has no valid shape of this kind."""
    null_values = (None,) * len(SHAPE_COLUMNS[kind])
    try:
        geom_type, coords = (
            plain_parsers.read_wkt(text)
            if file_format == "wkt"
            else plain_parsers.read_geojson(text)
        )
    except ValueError:
        return null_values
    positions = plain_parsers.flatten_positions(coords)
    if not positions or (
        (kind, file_format) == ("points", "geojson") and geom_type != "Point"
    ):
        return null_values
    if kind == "polygons":
        is_valid = geom_type == "Polygon" and all(
            len(ring) >= 4 and ring[0] == ring[-1] for ring in coords
        )
        return (tuple(map(tuple, coords)),) if is_valid else null_values
    xs, ys = zip(*positions)
    return (min(xs), min(ys), max(xs), max(ys))[: len(null_values)]


@pytest.mark.parametrize("kind", SHAPE_COLUMNS)
@pytest.mark.parametrize(
    ("file_format", "texts"),
    [("wkt", EDGE_CASE_WKT), ("geojson", EDGE_CASE_GEOJSON)],
    ids=["wkt", "geojson"],
)
def test_edge_case_geometries_match_reference_parser(spark, kind, file_format, texts):
    parsed_df = parse_shapes(
        create_local_table(spark, enumerate(texts), "id int, line_text string"),
        kind,
        file_format,
    )
    expected = [
        (n, *expected_shape(kind, file_format, text)) for n, text in enumerate(texts)
    ]
    assert collect_sorted_tuples(parsed_df, "id", *SHAPE_COLUMNS[kind]) == expected
    assert collect_sorted_tuples(parsed_df.filter("reason IS NULL"), "id") == [
        row[:1] for row in expected if row[1] is not None
    ]


def test_malformed_lines_are_quarantined_with_a_reason(spark, tmp_path):
    (tmp_path / "points.csv").write_text(
        'name,x,y\na, 1.5 ,-2e0,more\n\nb,1\n"c,d",1,2\ne,1d,2\nf,Infinity,2\n'
    )
    loaded = load_layer(
        spark,
        "points",
        [TextSource(str(tmp_path / "points.csv"), "csv", 1)],
        str(tmp_path / "out"),
    )
    assert collect_sorted_tuples(loaded.shapes, "line_id", "x", "y", "user_data") == [
        (2, 1.5, -2.0, "a, 1.5 ,-2e0,more")
    ]
    reasons = {
        1: "bad_number",
        3: "empty_line",
        4: "malformed_geometry",
        **dict.fromkeys([5, 6, 7], "bad_number"),
    }
    assert (
        dict(collect_sorted_tuples(loaded.quarantine, "line_id", "reason")) == reasons
    )


def test_unknown_formats_and_negative_offsets_are_rejected():
    with pytest.raises(ValueError, match="unknown format"):
        TextSource("anywhere", "shapefile")
    with pytest.raises(ValueError, match="offset"):
        TextSource("anywhere", "csv", -1)


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    lines = [f"line {n} {'x' * (n % 50)}" for n in range(900)]
    (tmp_path / "a.txt").write_text("\n".join(lines[:500]) + "\n")
    (tmp_path / "b c.txt").write_bytes("\r\n".join(lines[500:800]).encode())
    (tmp_path / "d.txt.gz").write_bytes(gzip.compress("\n".join(lines[800:]).encode()))
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        assert collect_sorted_tuples(
            read_lines(spark, str(tmp_path)), "line_id", "line_text"
        ) == list(enumerate(lines, 1))


def test_range_and_nearest_jobs_avoid_materializing_full_input(
    spark, tmp_path, monkeypatch
):
    lines = ["broken" if n % 700 == 5 else f"{n % 1000},0" for n in range(1, 6001)]
    (tmp_path / "in").mkdir()
    for name, start, stop in (
        ("a", 0, 4000),
        ("b", 4000, 4003),
        ("c", 4003, 4010),
        ("d", 4010, 6000),
    ):
        (tmp_path / "in" / name).write_text("\n".join(lines[start:stop]))
    sources = [TextSource(str(tmp_path / "in"))]
    output_dir = str(tmp_path)
    materialized_dfs = []
    original_materialize = text_lines.materialize
    monkeypatch.setattr(
        text_lines,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        range_df = range_job(spark, "points", sources, Box(7, 0, 7, 0), output_dir)
        assert collect_sorted_tuples(range_df, "line_id", "user_data") == [
            (n, "7,0") for n in range(7, 6000, 1000)
        ]
        nearest_df = nearest_job(
            spark, "points", sources, Point(7, 0), 8, output_dir, partitions=20
        )
        assert collect_sorted_tuples(nearest_df, "place", "line_id") == list(
            enumerate([*range(7, 6000, 1000), 6, 8], 1)
        )
    assert collect_sorted_tuples(
        read_latest(spark, output_dir, "quarantine"), "line_id"
    ) == [(n,) for n in range(5, 6000, 700)]
    assert len(materialized_dfs) == 2 and all(
        df.count() < 200 for df in materialized_dfs
    )


def expected_parts(lines):
    for line_id, text, file_format in lines:
        with suppress(ValueError):
            for part_index, (kind, paths) in enumerate(
                plain_parsers.read_parts(text, file_format)
            ):
                xs, ys = zip(*plain_parsers.flatten_positions(paths))
                yield line_id, part_index, kind, paths, min(xs), min(ys), max(xs), max(
                    ys
                )


def test_numbered_lines_round_trip_preserves_special_characters(spark, tmp_path):
    lines = [(-4, ""), (7, "\ttabs\t\t"), (8, " padéd  "), (9, '"quoted\\')]
    path = write_numbered_lines(
        create_local_table(spark, lines, "line_id bigint, line_text string"),
        str(tmp_path),
        "lines",
    )
    assert (
        collect_sorted_tuples(
            read_lines(spark, path, numbered=True), "line_id", "line_text"
        )
        == lines
    )


def test_geojson_export_round_trips_exactly_after_rerun(spark, tmp_path):
    positions = [(0.1 + 0.2, -1 / 3), (5e-324, 1.7976931348623157e308), (1, 2), (1, 2)]
    for count in (3, 4, 4):
        export_geojson(make_points(spark, positions[:count]), str(tmp_path))
    with pytest.raises(FileExistsError):
        export_geojson(make_points(spark, [(9, 9)] * 20), str(tmp_path))
    loaded = load_layer(
        spark, "points", [TextSource(f"{tmp_path}/geojson", "geojson")], str(tmp_path)
    )
    assert collect_sorted_tuples(loaded.lines, "x", "y") == sorted(positions)
