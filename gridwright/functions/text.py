"""Strict parsers for text fields. Each returns null where a plain cast would coerce invalid input or fail."""

from pyspark.sql import Column
from pyspark.sql.functions import when

DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_TIME = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_COUNT = r"[0-9]{1,9}"


def parse_decimal(field: Column) -> Column:
    """Parse a decimal number with optional sign and exponent. Values that overflow a double become infinite."""
    return _cast_if_matching(field, DECIMAL, "double")


def parse_time(field: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp without a time zone."""
    return _cast_if_matching(field, _TIME, "timestamp_ntz")


def parse_count(field: Column) -> Column:
    """Parse an unsigned integer of one to nine digits."""
    return _cast_if_matching(field, _COUNT, "int")


def _cast_if_matching(field: Column, pattern: str, data_type: str) -> Column:
    return when(field.rlike(rf"\A *+{pattern} *+\z"), field.try_cast(data_type))
