"""Reporting job that builds the four standard reports from the operational tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from seatledger.cabins import STANDARD_LAYOUT, Layout
from seatledger.concurrency import run_together
from seatledger.functions.temporal import TimestampLike
from seatledger.operators import availability, reports
from seatledger.operators.ordering import preview
from seatledger.schemas import OPERATIONAL_TABLES, PASSENGER
from seatledger.sources.tables import StoredTable

INPUT_TABLES = ("passenger", "flights", "reservations")
PREVIEW_NAME = "passenger_preview"


class SchemaError(ValueError):
    """Raised when a required table or column is missing, or a column has the wrong type."""


def check_schema(name: str, df: DataFrame) -> None:
    """Raise ``SchemaError`` unless an operational table has its declared columns and types."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in OPERATIONAL_TABLES[name].schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{name}: {'; '.join(mismatches)}")


def run_report_suite(
    tables: Mapping[str, DataFrame],
    output_dir: str,
    source: str,
    dest: str,
    start: TimestampLike,
    end: TimestampLike,
    layout: Layout = STANDARD_LAYOUT,
    bookings_in_range: DataFrame | None = None,
) -> dict[str, StoredTable]:
    """Write each report and a bookings preview to separate directories under ``output_dir``.

    The flight schedule uses the exact ``start`` and ``end`` timestamps, while the route ranking
    extends the range to whole days. Pass ``bookings_in_range`` if reading only those days is
    cheaper than a full scan, e.g. with ``Namespace.read_days``.
    """
    for name in INPUT_TABLES:
        if name not in tables:
            raise SchemaError(f"there is no table {name}")
        check_schema(name, tables[name])
    passenger, flights, reservations = (tables[name] for name in INPUT_TABLES)
    bookings_in_range = passenger if bookings_in_range is None else bookings_in_range
    report_dfs = {
        PREVIEW_NAME: preview(passenger, order=PASSENGER.key),
        "flight_schedule": reports.flight_schedule(
            bookings_in_range, source, dest, start, end
        ),
        "top_routes": reports.top_routes(bookings_in_range, start, end),
        "seat_availability": availability.seat_availability(
            flights, reservations, source, dest, layout=layout
        ),
        "flight_occupancy": reports.flight_occupancy(reservations, layout),
    }
    spark = passenger.sparkSession
    output_tables = {
        name: StoredTable(spark, f"{output_dir}/{name}") for name in report_dfs
    }
    run_together(
        spark,
        *(partial(output_tables[name].replace, df) for name, df in report_dfs.items()),
    )
    return output_tables
