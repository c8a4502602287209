"""Strict parsers for raw string columns. Malformed input yields null instead of an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    octet_length,
    regexp_replace,
    substr,
    substring_index,
    when,
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# Field formats in booking requests.
CLOCK_TIME_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d"
TRAVEL_DATE_PATTERN = rf"{_DATE_PATTERN}(?:[T ]{_TIME_PATTERN}(?:\.000)?)?"
INTEGER_PATTERN = r" *[+-]?\d{1,9} *"

# Field formats in CSV exports. DataFrame libraries write id columns containing nulls as floats,
# and times of day as durations.
EXPORT_INTEGER_PATTERN = r"-?\d+(?:\.0)?"
EXPORT_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}(?: {_TIME_PATTERN})?"
EXPORT_DURATION_PREFIX = "0 days "


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether ``pattern`` matches the entire string, including any trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_clock_time(text: Column) -> Column:
    """Parse and zero-pad a time of day (``9:5:3`` to ``09:05:03``) so it sorts chronologically."""
    padded = when(octet_length(text) == len("HH:mm:ss"), text).otherwise(
        regexp_replace(text, r"\b(\d)\b", "0$1")
    )
    return when(is_full_match(text, CLOCK_TIME_PATTERN), padded)


def parse_travel_date(text: Column) -> Column:
    """Parse an ISO date with an optional time of day as ``timestamp_ntz``."""
    return when(
        is_full_match(text, TRAVEL_DATE_PATTERN), text.try_cast("timestamp_ntz")
    )


def parse_party_size(text: Column) -> Column:
    """Parse a seat count of up to nine digits, allowing a sign and surrounding spaces."""
    return when(is_full_match(text, INTEGER_PATTERN), text.try_cast("bigint"))


def parse_age(text: Column) -> Column:
    """Parse an age in the same format as a party size, without range validation."""
    return when(is_full_match(text, INTEGER_PATTERN), text.try_cast("int"))


def parse_export_integer(text: Column, kind: str = "bigint") -> Column:
    """Parse an integer formatted as ``12`` or ``12.0`` without casting through floating point."""
    return when(
        is_full_match(text, EXPORT_INTEGER_PATTERN),
        substring_index(text, ".", 1).try_cast(kind),
    )


def parse_export_timestamp(text: Column) -> Column:
    """Parse a date with an optional time of day as ``timestamp_ntz``."""
    return when(
        is_full_match(text, EXPORT_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
    )


def parse_export_clock_time(text: Column) -> Column:
    """A duration such as ``0 days 10:15:00`` as a time of day; other text stays as it is."""
    time_part = substr(text, lit(len(EXPORT_DURATION_PREFIX) + 1))
    return when(text.startswith(EXPORT_DURATION_PREFIX), time_part).otherwise(text)
