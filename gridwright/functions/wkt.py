"""Parsers for two-dimensional well-known text (WKT).

The patterns use possessive quantifiers throughout, so a line with thousands of vertices is matched in one
pass without backtracking or recursion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    when,
)

from gridwright.functions.text import DECIMAL


def _list_of(item: str) -> str:
    return rf"\( *+(?:{item})(?: *+, *+(?:{item}))*+ *+\)"


def _tagged(keyword: str, body: str) -> str:
    return rf"{keyword}(?: ++EMPTY| *+{body})"


def _anchored(pattern: str) -> str:
    return rf"(?i)\A *+(?:{pattern}) *+\z"


_POSITION = rf"{DECIMAL} ++{DECIMAL}"
_POINT = rf"\( *+{_POSITION} *+\)"
_PATH = _list_of(_POSITION)
_PATHS = _list_of(f"{_PATH}|EMPTY")
_SIMPLE_GEOMETRY = "|".join(
    [
        _tagged("POINT", _POINT),
        _tagged("LINESTRING", _PATH),
        _tagged("POLYGON", _PATHS),
        _tagged("MULTIPOINT", _list_of(f"{_POSITION}|{_POINT}|EMPTY")),
        _tagged("MULTILINESTRING", _PATHS),
        _tagged("MULTIPOLYGON", _list_of(f"{_PATHS}|EMPTY")),
    ]
)
_GEOMETRY = _anchored(
    f"{_SIMPLE_GEOMETRY}|{_tagged('GEOMETRYCOLLECTION', _list_of(_SIMPLE_GEOMETRY))}"
)
_POLYGON = _anchored(f"POLYGON *+{_list_of(_PATH)}")
# Matches nested collections after all other geometries are replaced by #. Does not check for balanced parentheses.
_MEMBER = r"(?:GEOMETRYCOLLECTION *+\( *+)*+(?:#|GEOMETRYCOLLECTION ++EMPTY)(?: *+\))*+"
_SKELETON = _anchored(rf"{_MEMBER}(?: *+, *+{_MEMBER})*+")


def parse_positions(text: Column) -> Column:
    """Parse all positions of a geometry as ``array<struct<x, y>>``, or return null if it is malformed."""
    return when(text.rlike(_GEOMETRY), _extract_positions(text))


def parse_polygon_rings(text: Column) -> Column:
    """Parse the rings of a well-formed POLYGON in input order, or return null for any other input."""
    rings = regexp_extract_all(text, lit(r"\(([^()]++)\)"), 1)
    return when(text.rlike(_POLYGON), transform(rings, _extract_positions))


def members(text: Column) -> Column:
    """Extract the WKT of each member geometry, flattening collections at any depth. Return null if malformed."""
    member_pattern = lit(f"(?i){_SIMPLE_GEOMETRY}")
    skeleton = regexp_replace(text, member_pattern, "#")

    def update_depth(depth: Column, token: Column) -> Column:
        return when(token == "(", depth + 1).when(
            depth > 0, depth - (token == ")").cast("int")
        )

    is_balanced = (
        aggregate(regexp_extract_all(skeleton, lit("[(),]"), 0), lit(0), update_depth)
        == 0
    )
    return when(
        ~text.contains("#") & skeleton.rlike(_SKELETON) & is_balanced,
        regexp_extract_all(text, member_pattern, 0),
    )


def parts(member: Column) -> Column:
    """Return the ``kind`` and ``paths`` of each point, line or polygon in a geometry returned by ``members``."""

    def extract_parts(kind: str, part_pattern: str, path_pattern: str) -> Column:
        def extract_paths(part: Column) -> Column:
            return transform(
                regexp_extract_all(part, lit(f"(?i){path_pattern}"), 0),
                _extract_positions,
            )

        matches = regexp_extract_all(member, lit(f"(?i){part_pattern}"), 0)
        return transform(
            matches,
            lambda part: struct(
                lit(kind).alias("kind"), extract_paths(part).alias("paths")
            ),
        )

    return (
        when(
            member.rlike(r"(?i)\A(MULTI)?POINT"),
            extract_parts("point", _POSITION, _POSITION),
        )
        .when(member.rlike(r"(?i)\A(MULTI)?LINE"), extract_parts("line", _PATH, _PATH))
        .otherwise(extract_parts("polygon", _PATHS, f"{_PATH}|EMPTY"))
    )


def _extract_positions(text: Column) -> Column:
    pair_pattern = lit(f"({DECIMAL}) ++({DECIMAL})")
    xs, ys = (regexp_extract_all(text, pair_pattern, group) for group in (1, 2))
    return arrays_zip(xs, ys).cast("array<struct<x:double,y:double>>")
