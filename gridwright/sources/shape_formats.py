"""Parse text lines into points, boxes or polygons. Invalid lines are kept and tagged with a ``reason``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    length,
    lit,
    rtrim,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from gridwright.functions import geojson, wkt
from gridwright.functions.polygons import has_invalid_position, ring_validation_error
from gridwright.functions.text import parse_decimal
from gridwright.geometry import Kind
from gridwright.plans.shaping import with_pinned_columns

FORMATS = ("csv", "tsv", "geojson", "wkt")
SUPPORTED_KINDS = ("points", "boxes", "polygons")
SEPARATORS = {"csv": ",", "tsv": "\t", "wkt": "\t"}

# A box is the bounding box of the positions parsed from a line, and a point is its lower-left corner.
_SHAPE_FROM_POSITIONS = {
    "points": {"x": "array_min(_shape.x)", "y": "array_min(_shape.y)"},
    "boxes": {
        "min_x": "array_min(_shape.x)",
        "min_y": "array_min(_shape.y)",
        "max_x": "array_max(_shape.x)",
        "max_y": "array_max(_shape.y)",
    },
}
_DELIMITED_POSITION_COUNTS = {"points": 1, "boxes": 2}

_POSITIONS_ERROR_REASON = f"""CASE
    WHEN size(_shape) = 0 THEN 'empty_geometry'
    WHEN {has_invalid_position("_shape")} THEN 'bad_number' END"""


def validate_format(file_format: str) -> None:
    if file_format not in FORMATS:
        raise ValueError(
            f"unknown format {file_format!r}; expected one of {', '.join(FORMATS)}"
        )


def parse_shapes(
    lines: DataFrame, kind: Kind, file_format: str, field_offset: int = 0
) -> DataFrame:
    """Parse ``line_text`` into geometry columns. Invalid lines get null geometry columns and an error ``reason``.

    For CSV and TSV, coordinates start at the zero-based ``field_offset`` and quoting is not supported.
    For WKT, the geometry is the tab-separated field at that offset; for GeoJSON, it is the whole line.
    """
    validate_format(file_format)
    if kind == "polygons":
        shape, validation_error, column_exprs = (
            _parse_rings(file_format),
            ring_validation_error("_shape"),
            {"rings": "_shape"},
        )
    elif kind in _SHAPE_FROM_POSITIONS:
        shape, validation_error, column_exprs = (
            _parse_positions(kind, file_format),
            F.expr(_POSITIONS_ERROR_REASON),
            _SHAPE_FROM_POSITIONS[kind],
        )
    else:
        raise ValueError(f"{kind} cannot be read from text")
    reason = (
        when(trim("line_text") == "", "empty_line")
        .when(col("_shape").isNull(), "malformed_geometry")
        .otherwise(validation_error)
    )
    parsed_df = with_pinned_columns(
        with_pinned_columns(
            _with_geometry_source(lines, file_format, field_offset), _shape=shape
        ),
        reason=reason,
    )
    geometry_columns = {
        name: F.expr(f"IF(reason IS NULL, {expr}, NULL)")
        for name, expr in column_exprs.items()
    }
    return parsed_df.withColumns(geometry_columns).select(
        *lines.columns, *column_exprs, "reason"
    )


def _with_geometry_source(
    lines: DataFrame, file_format: str, field_offset: int
) -> DataFrame:
    """Add a ``_source`` column with the line's raw geometry: a variant, a single field or an array of fields."""
    text = col("line_text")
    if file_format == "geojson":
        return with_pinned_columns(
            with_pinned_columns(lines, _json=geojson.parse_line(text)),
            _source=geojson.extract_geometry(col("_json"), text),
        )
    separator = SEPARATORS[file_format]
    fields = split(rtrim(text, lit(separator)), separator)
    if file_format == "wkt":
        return with_pinned_columns(lines, _source=get(fields, field_offset))
    return with_pinned_columns(
        lines, _source=F.slice(fields, field_offset + 1, length(text) + 1)
    )


def _parse_positions(kind: Kind, file_format: str) -> Column:
    source = col("_source")
    if file_format == "geojson":
        coordinates = (
            geojson.extract_coordinates(source, "Point")
            if kind == "points"
            else geojson.extract_all_coordinates(source)
        )
        return geojson.positions(coordinates)
    if file_format == "wkt":
        return wkt.parse_positions(source)
    n_positions = _DELIMITED_POSITION_COUNTS[kind]
    return when(
        size(source) >= 2 * n_positions,
        array(*(_parse_coordinate_pair(source, 2 * i) for i in range(n_positions))),
    )


def _parse_rings(file_format: str) -> Column:
    source = col("_source")
    if file_format == "geojson":
        return geojson.polygon_rings(source)
    if file_format == "wkt":
        return wkt.parse_polygon_rings(source)
    ring = transform(
        sequence(lit(0), size(source) - 1, lit(2)),
        lambda x_index: _parse_coordinate_pair(source, x_index),
    )
    return when((size(source) > 0) & (size(source) % 2 == 0), array(ring))


def _parse_coordinate_pair(fields: Column, x_index: Column | int) -> Column:
    return struct(
        parse_decimal(get(fields, x_index)).alias("x"),
        parse_decimal(get(fields, x_index + 1)).alias("y"),
    )
