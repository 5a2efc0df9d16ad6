"""Parse raw taxi trip CSV lines. Fields are never quoted, and unused fields are ignored."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, split, when

from gridwright.functions.numbers import all_finite
from gridwright.functions.text import parse_count, parse_decimal, parse_time
from gridwright.plans.shaping import with_pinned_columns

# Maps each column name to its zero-based field index and its parser.
TRIP_FIELDS = {
    "pickup_ts": (1, parse_time),
    "dropoff_ts": (2, parse_time),
    "passenger_count": (3, parse_count),
    "pickup_lon": (5, parse_decimal),
    "pickup_lat": (6, parse_decimal),
    "dropoff_lon": (9, parse_decimal),
    "dropoff_lat": (10, parse_decimal),
    "fare_amount": (12, parse_decimal),
}
PICKUP_FIELDS = ("pickup_ts", "pickup_lon", "pickup_lat")


def parse_trips(
    lines: DataFrame, fields: Sequence[str] = tuple(TRIP_FIELDS)
) -> DataFrame:
    """Add ``fields`` as typed columns (null if malformed) and a ``readable`` flag for a valid pickup time and location.

    All parsed fields are null when ``readable`` is false.
    """
    max_index = max(TRIP_FIELDS[name][0] for name in fields)
    split_df = with_pinned_columns(
        lines, _fields=split("line_text", ",", max_index + 2)
    )
    field_specs = {name: TRIP_FIELDS[name] for name in fields}
    parsed_df = with_pinned_columns(
        split_df,
        **{
            name: parse(get("_fields", index))
            for name, (index, parse) in field_specs.items()
        }
    )
    has_valid_pickup = col("pickup_ts").isNotNull() & all_finite(
        "pickup_lon", "pickup_lat"
    ).eqNullSafe(True)

    def null_if_invalid(name: str) -> Column:
        is_decimal = field_specs[name][1] is parse_decimal
        return when(
            has_valid_pickup & all_finite(name) if is_decimal else has_valid_pickup,
            col(name),
        ).alias(name)

    return parsed_df.select(
        *lines.columns,
        has_valid_pickup.alias("readable"),
        *map(null_if_invalid, fields)
    )


def is_header(line: Column) -> Column:
    """Check whether a line is a header: its pickup time field contains "pickup" and no digits."""
    return line.rlike(r"(?i)\A[^,]*+,[^,0-9]*pickup[^,0-9]*+,")


def first_line(lines: DataFrame) -> str | None:
    """Return the text of the line with the lowest id, which is the header of a set of files."""
    first_row = lines.select("line_id", "line_text").orderBy("line_id").first()
    return first_row.line_text if first_row else None


def get_malformed_lines(parsed_df: DataFrame, header: str | None = None) -> DataFrame:
    """Return the lines to quarantine: unparseable lines that neither equal ``header`` nor match the header pattern.

    A stream has no first line to compare against, so its headers are detected by the pattern alone.
    """
    text = col("line_text")
    malformed_df = parsed_df.filter(
        ~col("readable") & ~text.eqNullSafe(header) & ~is_header(text)
    )
    return malformed_df.select("line_id", "source_file", "line_text")


def parse_pickups(lines: DataFrame) -> DataFrame:
    """Parse only the pickup fields, keeping ``line_text`` only for lines without a valid pickup."""
    return parse_trips(lines, PICKUP_FIELDS).withColumn(
        "line_text", expr("IF(readable, NULL, line_text)")
    )
