"""Parse and format newline-delimited GeoJSON, with one geometry or Feature per line.

Spark's variant type validates the JSON syntax. Coordinate nesting is then validated on the compact
JSON string, where numbers can still be distinguished from quoted numbers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    concat,
    flatten,
    from_json,
    get,
    lit,
    regexp_extract_all,
    regexp_substr,
    split,
    struct,
    to_json,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# Number of array levels enclosing the positions of each geometry type.
NESTING_DEPTHS = {
    "Point": 0,
    "MultiPoint": 1,
    "LineString": 1,
    "MultiLineString": 2,
    "Polygon": 2,
    "MultiPolygon": 3,
}

_NUMBER = r"-?+[0-9][0-9.E+-]*+"
_SIMPLE_GEOMETRY_FIELDS = "type: string, coordinates: variant"
_GEOMETRY_FIELDS = (
    f"{_SIMPLE_GEOMETRY_FIELDS}, geometries: array<struct<{_SIMPLE_GEOMETRY_FIELDS}>>"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def parse_line(line: Column) -> Column:
    """Parse the line as a variant if it is exactly one JSON value, otherwise return null.

    The parser stops after the first value. To detect trailing text, the line is parsed as the first
    element of an array that must end with a sentinel holding the line's hash. Variants do not allow
    duplicate keys, so only the geometry fields are parsed from lines that have them.
    """
    geometry_fields = _parse_with_sentinel(
        line, f"{_GEOMETRY_FIELDS}, geometry: struct<{_GEOMETRY_FIELDS}>"
    )
    return coalesce(
        try_parse_json(_wrap_with_sentinel(line)), to_variant_object(geometry_fields)
    )


def extract_geometry(parsed: Column, line: Column) -> Column:
    """Extract the geometry from a ``parse_line`` result: either the object itself or a Feature's geometry."""
    has_sentinel = try_variant_get(parsed, "$[1].type", "string") == _sentinel(line)
    is_feature = try_variant_get(parsed, "$[0].type", "string") == "Feature"
    return when(
        has_sentinel & is_feature, try_variant_get(parsed, "$[0].geometry", "variant")
    ).when(has_sentinel, try_variant_get(parsed, "$[0]", "variant"))


def extract_coordinates(geometry: Column, *geometry_types: str) -> Column:
    """Return a compact string such as ``Point[1,2]`` if the geometry has one of the given types and valid nesting."""
    text = to_json(try_variant_get(geometry, "$.coordinates", "variant"))
    nesting_pattern = "|".join(
        name + _nested_array_pattern(NESTING_DEPTHS[name]) for name in geometry_types
    )
    tagged_coords = concat(try_variant_get(geometry, "$.type", "string"), text)
    return regexp_substr(tagged_coords, lit(rf"\A(?:{nesting_pattern})\z"))


def extract_all_coordinates(geometry: Column) -> Column:
    """Apply ``extract_coordinates`` to any geometry type, concatenating the results for a GeometryCollection."""
    members = try_variant_get(geometry, "$.geometries", "array<variant>")
    member_coords = aggregate(
        members,
        lit(""),
        lambda text, member: concat(text, extract_coordinates(member, *NESTING_DEPTHS)),
    )
    is_collection = (
        try_variant_get(geometry, "$.type", "string") == "GeometryCollection"
    )
    return when(is_collection, member_coords).otherwise(
        extract_coordinates(geometry, *NESTING_DEPTHS)
    )


def positions(text: Column) -> Column:
    """Parse validated coordinates into ``array<struct<x, y>>``, dropping z values."""
    xy_pattern = lit(rf"\[({_NUMBER}),({_NUMBER})")
    xs, ys = (regexp_extract_all(text, xy_pattern, group) for group in (1, 2))
    return arrays_zip(xs, ys).cast("array<struct<x:double,y:double>>")


def polygon_rings(geometry: Column) -> Column:
    """Return a Polygon's rings in input order, or null for anything else."""
    ring_delimiter = r"(?<=\]\]|\[\]),"
    return transform(
        split(extract_coordinates(geometry, "Polygon"), ring_delimiter), positions
    )


def members(line: Column) -> Column:
    """Return the ``extract_coordinates`` result for each geometry in a line, with null for malformed geometries.

    Nested collections are fully flattened as strings, one level at a time, to allow duplicate keys at any depth.
    """

    def get_field(text: Column, name: str, data_type: str = "string") -> Column:
        return from_json(text, f"{name} {data_type}")[name]

    def get_json_objects(text: Column, name: str, type_template: str = "{}") -> Column:
        are_objects = get_field(
            text, name, type_template.format("struct<type: string>")
        ).isNotNull()
        return when(are_objects, get_field(text, name, type_template.format("string")))

    def expand_collection(text: Column) -> Column:
        is_collection = get_field(text, "type") == "GeometryCollection"
        return when(
            is_collection, get_json_objects(text, "geometries", "array<{}>")
        ).otherwise(array(text))

    def extract_member_coordinates(geometry: Column) -> Column:
        is_empty_point = (geometry["type"] == "Point") & (
            to_json(geometry["coordinates"]) == "[]"
        )
        return when(is_empty_point, "Point[]").otherwise(
            extract_coordinates(to_variant_object(geometry), *NESTING_DEPTHS)
        )

    root_geometry = when(
        get_field(line, "type") == "Feature", get_json_objects(line, "geometry")
    ).otherwise(line)
    levels = regexp_extract_all(line, lit("GeometryCollection"), 0)
    flattened = aggregate(
        levels,
        array(root_geometry),
        lambda acc, _: flatten(transform(acc, expand_collection)),
    )
    geometries = transform(
        flattened, lambda text: from_json(text, f"struct<{_SIMPLE_GEOMETRY_FIELDS}>")
    )
    return when(
        get(_parse_with_sentinel(line, "type: string"), 1)["type"] == _sentinel(line),
        transform(geometries, extract_member_coordinates),
    )


def parts(text: Column) -> Column:
    """Return the ``kind`` and ``paths`` of each point, line or polygon in validated coordinates."""

    def extract_parts(kind: str, depth: int) -> Column:
        def extract_paths(part: Column) -> Column:
            return transform(
                regexp_extract_all(part, lit(_nested_array_pattern(min(depth, 1))), 0),
                positions,
            ).alias("paths")

        matches = regexp_extract_all(text, lit(_nested_array_pattern(depth)), 0)
        return transform(
            matches, lambda part: struct(lit(kind).alias("kind"), extract_paths(part))
        )

    points_or_lines = when(text.contains("Point"), extract_parts("point", 0)).when(
        text.contains("Line"), extract_parts("line", 1)
    )
    return points_or_lines.otherwise(extract_parts("polygon", 2))


def format_point(x: Column | str, y: Column | str) -> Column:
    """Serialize a Point as single-line GeoJSON, with enough precision to round-trip the doubles."""
    return to_json(struct(lit("Point").alias("type"), array(x, y).alias("coordinates")))


def _sentinel(line: Column) -> Column:
    return xxhash64(line).cast("string")


def _wrap_with_sentinel(line: Column) -> Column:
    return concat(lit("["), line, lit(',{"type":"'), _sentinel(line), lit('"}]'))


def _parse_with_sentinel(line: Column, fields: str) -> Column:
    """Parse ``fields`` from the line and its sentinel, returning null on a schema mismatch or malformed JSON."""
    text = concat(lit('{"items":'), _wrap_with_sentinel(line), lit("}"))
    parsed = from_json(
        text, f"items array<struct<{fields}>>, fault string", _STRICT_JSON_OPTIONS
    )
    return get(F.filter(array(parsed), lambda result: result["fault"].isNull()), 0)[
        "items"
    ]


def _nested_array_pattern(depth: int) -> str:
    if depth == 0:
        return rf"\[{_NUMBER}(?:,{_NUMBER})++\]"
    return rf"\[(?:{_nested_array_pattern(depth - 1)},?+)*+\]"
