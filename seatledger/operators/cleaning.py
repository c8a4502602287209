"""Parse and validate raw, all-string requests into typed bookings, without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, when

from seatledger.functions import parsing
from seatledger.operators.frames import compute_once
from seatledger.schemas import REQUEST_COLUMNS

# Parsers for the typed columns. Their order determines which parse error is reported.
_PARSERS = {
    "booking_time": parsing.parse_clock_time,
    "travel_date": parsing.parse_travel_date,
    "npass": parsing.parse_party_size,
    "age": parsing.parse_age,
}
_TYPED_COLUMNS = {column: f"typed_{column}" for column in _PARSERS}


def is_incomplete() -> Column:
    """Check whether any request column is null. Blank strings do not count as missing."""
    return expr(" OR ".join(f"{column} IS NULL" for column in REQUEST_COLUMNS))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add typed columns alongside the raw ones, and a rejection ``reason`` for invalid requests.

    ``accepted`` and ``select_rejected`` split the result, so both can come from one pass.
    """
    typed_cols = {
        _TYPED_COLUMNS[column]: parse(col(column)) for column, parse in _PARSERS.items()
    }
    reason = when(is_incomplete(), "missing_value")
    for column, typed_col in _TYPED_COLUMNS.items():
        reason = reason.when(isnull(typed_col), f"bad_{column}")
    reason = reason.when(col(_TYPED_COLUMNS["npass"]) == 0, "zero_npass")
    return compute_once(requests, **typed_cols).withColumn("reason", reason)


def accepted(validated: DataFrame) -> DataFrame:
    """Return the requests that passed validation, with typed values replacing the raw ones."""
    columns = [
        name
        for name in validated.columns
        if name not in ("reason", *_TYPED_COLUMNS.values())
    ]
    bookings = validated.filter("reason IS NULL").select(
        [_TYPED_COLUMNS.get(name, name) for name in columns]
    )
    return bookings.toDF(*columns)


def select_rejected(validated: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with their raw values and the ``reason``."""
    return validated.filter("reason IS NOT NULL").drop(*_TYPED_COLUMNS.values())


def clean_bookings(requests: DataFrame) -> DataFrame:
    """Parse requests and drop those that are incomplete, unparseable or for zero passengers.

    Columns outside ``REQUEST_COLUMNS`` pass through. Negative party sizes are kept but get no seat.
    """
    return accepted(validate_requests(requests))


def get_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that ``clean_bookings`` drops, each with the first applicable reason."""
    return select_rejected(validate_requests(requests))
