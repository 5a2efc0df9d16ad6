"""Pure-Python recursive WKT and GeoJSON parsers, used as a reference for the library's pattern-based parsing.

Both parsers return ``(type, content)`` or raise ``ValueError``. Content is a position tuple or nested lists of them.
"""

import json
import math
import re

DEPTHS = {
    "Point": 0,
    "MultiPoint": 1,
    "LineString": 1,
    "MultiLineString": 2,
    "Polygon": 2,
    "MultiPolygon": 3,
}
_NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)(E[+-]?\d+)?")


def read_geojson(line):
    value = json.loads(line, parse_constant=_reject)
    if isinstance(value, dict) and value.get("type") == "Feature":
        value = value.get("geometry")
    if isinstance(value, dict) and value.get("type") == "GeometryCollection":
        _require(isinstance(value.get("geometries"), list))
        return "GeometryCollection", [
            _json_geometry(member)[1] for member in value["geometries"]
        ]
    return _json_geometry(value)


def read_wkt(text):
    tokens = [*re.findall(r"[(),]|[^ (),]+", text.upper()), "<end>"]
    if tokens[0] == "GEOMETRYCOLLECTION":
        tokens.pop(0)
        geometry = "GeometryCollection", _wkt_list(
            tokens, lambda: _wkt_geometry(tokens)[1]
        )
    else:
        geometry = _wkt_geometry(tokens)
    _require(tokens == ["<end>"])
    return geometry


def read_parts(text, file_format):
    """Return ``(kind, paths)`` for each non-empty point, line and polygon, flattening collections of any depth."""
    if file_format == "wkt":
        tokens = [*re.findall(r"[(),]|[^ (),]+", text.upper()), "<end>"]
        members = _wkt_members(tokens)
        _require(tokens == ["<end>"])
    else:
        value = json.loads(text, parse_constant=_reject)
        _require(isinstance(value, dict))
        members = _json_members(
            value.get("geometry") if value.get("type") == "Feature" else value
        )
    parts = []
    for geom_type, content in members:
        part_coords = content if geom_type.startswith("Multi") else [content]
        if geom_type.endswith("Point"):
            parts += [
                ("point", [[position]]) for position in flatten_positions(content)
            ]
        else:
            parts += [
                (
                    ("polygon", coords)
                    if geom_type.endswith("Polygon")
                    else ("line", [coords])
                )
                for coords in part_coords
            ]
    return [(kind, paths) for kind, paths in parts if flatten_positions(paths)]


def flatten_positions(content):
    return (
        [content]
        if isinstance(content, tuple)
        else [point for part in content for point in flatten_positions(part)]
    )


def _reject(text):
    raise ValueError(text)


def _require(condition):
    if not condition:
        _reject("malformed geometry")


def _json_members(value):
    _require(isinstance(value, dict))
    if value.get("type") != "GeometryCollection":
        return (
            []
            if (value.get("type"), value.get("coordinates")) == ("Point", [])
            else [_json_geometry(value)]
        )
    _require(isinstance(value.get("geometries"), list))
    return [member for child in value["geometries"] for member in _json_members(child)]


def _wkt_members(tokens):
    if tokens[0] != "GEOMETRYCOLLECTION":
        return [_wkt_geometry(tokens)]
    tokens.pop(0)
    return [
        member
        for child in _wkt_list(tokens, lambda: _wkt_members(tokens))
        for member in child
    ]


def _json_geometry(value):
    _require(isinstance(value, dict) and value.get("type") in list(DEPTHS))
    return value["type"], _json_content(value.get("coordinates"), DEPTHS[value["type"]])


def _json_content(value, depth):
    _require(isinstance(value, list))
    if depth:
        return [_json_content(part, depth - 1) for part in value]
    _require(
        len(value) >= 2
        and all(
            type(number) in (int, float) and math.isfinite(number) for number in value
        )
    )
    return float(value[0]), float(value[1])


def _wkt_geometry(tokens):
    geom_type = next((name for name in DEPTHS if name.upper() == tokens[0]), None)
    _require(geom_type)
    tokens.pop(0)
    if geom_type == "Point":
        return geom_type, _wkt_point(tokens)
    if geom_type == "MultiPoint":
        return geom_type, _wkt_list(
            tokens,
            lambda: (_wkt_point if tokens[0] in ("(", "EMPTY") else _wkt_position)(
                tokens
            ),
        )
    return geom_type, _wkt_content(tokens, DEPTHS[geom_type])


def _wkt_content(tokens, depth):
    return (
        _wkt_list(tokens, lambda: _wkt_content(tokens, depth - 1))
        if depth
        else _wkt_position(tokens)
    )


def _wkt_point(tokens):
    content = _wkt_content(tokens, 1)
    _require(len(content) <= 1)
    return content


def _wkt_position(tokens):
    _require(
        len(tokens) > 2
        and all(
            _NUMBER.fullmatch(token) and math.isfinite(float(token))
            for token in tokens[:2]
        )
    )
    return float(tokens.pop(0)), float(tokens.pop(0))


def _wkt_list(tokens, parse_item):
    items = []
    if tokens[0] != "EMPTY":
        while tokens[0] == ("," if items else "("):
            tokens.pop(0)
            items.append(parse_item())
        _require(items and tokens[0] == ")")
    tokens.pop(0)
    return items
