"""Unit tests for scalar column functions."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, explode, lit

from seatledger.functions import parsing, temporal
from seatledger.functions.text import ascii_upper

# This time does not exist in the session's time zone.
DST_GAP_TIMESTAMP = datetime(2100, 3, 14, 2, 30)

PARSER_CASES = {
    parsing.parse_clock_time: {
        "9:5:3": "09:05:03",
        "23:59:59": "23:59:59",
        **dict.fromkeys(
            ["24:00:00", "1:60:0", "9:05", "009:05:03", "9:5:3\n", "٩:5:3", "", None]
        ),
    },
    parsing.parse_travel_date: {
        "2100-01-05": datetime(2100, 1, 5),
        "2100-03-14T02:30:00.000": DST_GAP_TIMESTAMP,
        **dict.fromkeys(
            ["2100-02-29", "0000-01-01", "2100-01-05T08:45", "2100-01-05Z", "today"]
        ),
    },
    parsing.parse_party_size: {
        " +2 ": 2,
        "-000000001": -1,
        **dict.fromkeys(["2.0", "1234567890", "\t2", "- 2", "2L"]),
    },
    parsing.parse_export_integer: {
        "9007199254740993.0": 9007199254740993,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(["9223372036854775808", "1.00", "1.", "+1", " 1"]),
    },
    parsing.parse_export_clock_time: {
        "0 days 10:15:00": "10:15:00",
        "10 days 1": "10 days 1",
    },
    temporal.time_since_midnight: {"09:05:03": timedelta(seconds=32_703), "soon": None},
    ascii_upper: {"insert": "INSERT", "ınſert": "ıNſERT"},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "function", PARSER_CASES, ids=lambda function: function.__name__
)
def test_strings_are_parsed_strictly(spark, settings, function, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    df = spark.range(1).select(explode(lit(list(PARSER_CASES[function]))).alias("text"))
    assert (
        dict(df.select("text", function(col("text"))).collect())
        == PARSER_CASES[function]
    )


def test_timestamp_arithmetic_ignores_dst_transitions(spark):
    gap_timestamp = temporal.timestamp_literal(DST_GAP_TIMESTAMP)
    results = spark.range(1).select(
        temporal.start_of_hour(gap_timestamp),
        temporal.subtract_seconds(
            temporal.timestamp_literal("2100-03-14 03:30:00"), lit(3_600)
        ),
        temporal.seconds_between(
            temporal.timestamp_literal(date(2100, 3, 14)),
            temporal.timestamp_literal("2100-03-15"),
        ),
        temporal.seconds_between(
            temporal.timestamp_literal("2100-03-14 02:30:00.5"), gap_timestamp
        ),
        temporal.start_of_week(
            temporal.timestamp_literal("2099-12-31 23:59:59"), "2100-01-01"
        ),
    )
    assert tuple(results.first()) == (
        datetime(2100, 3, 14, 2),
        DST_GAP_TIMESTAMP,
        86_400,
        -1,
        date(2099, 12, 25),
    )
