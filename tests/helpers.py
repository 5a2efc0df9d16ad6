"""Test helpers for building small spatial layers and comparing results."""

import io
import math
from contextlib import contextmanager, redirect_stdout

import duckdb

from gridwright.geometry import RINGS_TYPE
from gridwright.operators.layers import as_boxes, as_points, as_polygons
from gridwright.plans.shaping import create_local_table
from gridwright.sources.catalog import SCHEMAS

TRIP_HEADER = "vendor,pickup_time,dropoff_time,passengers,miles,pickup_lon,pickup_lat"


def make_trip_line(time, lon, lat):
    return f"1,{time},{time},1,2.5,{lon},{lat}"


def make_points(spark, coordinates, id_column="id"):
    rows = [(row_id, *point) for row_id, point in enumerate(coordinates)]
    return as_points(
        create_local_table(spark, rows, f"{id_column} bigint, x double, y double")
    )


def make_boxes(spark, corners, id_column="id"):
    rows = [(row_id, *box) for row_id, box in enumerate(corners)]
    return as_boxes(
        create_local_table(
            spark,
            rows,
            f"{id_column} bigint, x1 double, y1 double, x2 double, y2 double",
        )
    )


def make_polygons(spark, shapes, id_column="id"):
    return as_polygons(
        create_local_table(
            spark, enumerate(shapes), f"{id_column} bigint, rings {RINGS_TYPE}"
        )
    )


def ring(*vertices):
    return [*vertices, vertices[0]]


def rectangle(x0, y0, x1, y1):
    return ring((x0, y0), (x1, y0), (x1, y1), (x0, y1))


def collect_sorted_tuples(frame, *columns):
    """Collect rows as a sorted list of plain tuples, preserving duplicates."""
    return sorted(
        (
            _to_nested_tuples(row)
            for row in (frame.select(*columns) if columns else frame).collect()
        ),
        key=_sort_key,
    )


def plan_of(frame):
    with redirect_stdout(io.StringIO()) as buffer:
        frame.explain("formatted")
    return buffer.getvalue()


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(data_dir, query):
    """Run a DuckDB query against the standard tables and return its column names and rows."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(query)
        return result.columns, [_to_nested_tuples(row) for row in result.fetchall()]


def sql_rows(data_dir, query):
    return run_sql(data_dir, query)[1]


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    actual, expected = (
        sorted(map(_to_nested_tuples, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    assert [(a, b) for a, b in zip(actual, expected) if not _is_close(a, b)][:3] == []


def _to_nested_tuples(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_nested_tuples, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(value):
    if isinstance(value, tuple):
        return 1, tuple(map(_sort_key, value))
    if value is None:
        return 0, 0
    return (2, 0) if value != value else (1, value)


def _is_close(a, b):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-15) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
