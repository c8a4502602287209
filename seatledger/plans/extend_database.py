"""Incremental load: append new workbooks to a stored database without changing existing rows.

A load writes to four tables, which cannot be updated atomically. All new rows are therefore first
committed as a single write-ahead journal entry, then appended to the tables under that entry's
tag. If the last entry was only partially applied, a run completes it before reading new files.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, lit, substr, when

from seatledger.cabins import STANDARD_LAYOUT, Layout
from seatledger.concurrency import run_together
from seatledger.functions.parsing import is_full_match
from seatledger.functions.text import prefixed_label
from seatledger.operators import operational
from seatledger.operators.allocation import allocate_seats
from seatledger.operators.availability import get_vacant_seats
from seatledger.operators.cleaning import accepted, select_rejected
from seatledger.operators.frames import union_all
from seatledger.operators.joins import lookup_join
from seatledger.operators.ordering import with_global_row_number
from seatledger.schemas import FLIGHT_KEY, PASSENGER, RESERVATIONS
from seatledger.session import small_files_together
from seatledger.sources.dataset import STORED_DEFINITIONS
from seatledger.sources.namespace import Namespace
from seatledger.sources.scratch import materialize
from seatledger.sources.spreadsheets import read_workbooks
from seatledger.sources.tables import StoredTable
from seatledger.sources.workbooks import validate_workbooks

_SOURCE_ROW_KEY = ["file_name", "row_no"]


class ExtendedDatabase:
    """A database's ``tables``, load journal, booking lineage (``origins``) and quarantined rows."""

    def __init__(self, spark: SparkSession, database_dir: str):
        self.tables = Namespace(spark, None, f"{database_dir}/tables")
        self.journal = StoredTable(spark, f"{database_dir}/additions/journal")
        self.origins = StoredTable(spark, f"{database_dir}/additions/origins")
        self.quarantine = StoredTable(spark, f"{database_dir}/additions/quarantine")

    def finish_last_load(self) -> None:
        """Apply the latest journal entry to every table missing it, writing ``origins`` last."""
        entries = self.journal.parts()
        tag = f"load-{len(entries)}"
        if not entries or self.origins.part_tagged(tag):
            return
        entry = self.journal.read_parts(entries[-1])
        bookings = entry.filter("res_id IS NULL")
        reservations = entry.filter("res_id IS NOT NULL").select(RESERVATIONS.columns)
        new_rows_by_table = {
            "passenger": bookings.select(PASSENGER.columns),
            "flights": operational.flights_table(bookings.filter("opens_flight")),
            "reservations": reservations,
            "check_in": operational.check_in_table(
                reservations, operational.scattered_offset()
            ),
        }
        append_tasks = (
            partial(self.tables.table(name).append, df, tag)
            for name, df in new_rows_by_table.items()
        )
        run_together(self.tables.spark, *append_tasks)
        self.origins.append(bookings.select(*_SOURCE_ROW_KEY, "passenger_id"), tag)

    def forget_loads(self) -> None:
        """Truncate the load history, for use after rebuilding the tables without earlier loads."""
        for table in (self.journal, self.origins, self.quarantine):
            if table.exists():
                table.replace(table.read().limit(0))

    def added_seats(self) -> DataFrame:
        """Return one row per seat of the added bookings. A booking with no seats appears once."""
        bookings = self.tables.read("passenger").select(
            "passenger_id", "flight_id", *FLIGHT_KEY
        )
        seats = self.tables.read("reservations").drop("flight_id", "travel_date")
        added_bookings = self.origins.read().join(bookings, "passenger_id")
        return added_bookings.join(seats, "passenger_id", "left").select(
            *_SOURCE_ROW_KEY, *bookings.columns, "res_id", "class", "seat_num"
        )


def _get_next_ids(stored_tables: Mapping[str, DataFrame]) -> Row:
    """Return the next passenger, flight and seat ids above all primary and foreign keys in use."""
    prefix = operational.FLIGHT_PREFIX
    is_numbered = is_full_match(col("flight_id"), rf"{prefix}\d{{1,18}}")
    flight_no = when(
        is_numbered, substr("flight_id", lit(len(prefix) + 1)).cast("bigint")
    )
    used_ids = union_all(stored_tables.values()).withColumn("flight_no", flight_no)
    return used_ids.selectExpr(
        "coalesce(max(passenger_id) + 1, 0) AS passenger",
        "coalesce(max(flight_no) + 1, 1) AS flight",
        "coalesce(max(greatest(res_id, check_in_id)) + 1, 0) AS seat",
    ).first()


def _assign_flight_ids(
    bookings: DataFrame, flights: DataFrame, next_flight_no: int
) -> DataFrame:
    """Add ``flight_id``, and flag the first booking of each new flight with ``opens_flight``."""
    min_flight_id = expr(
        "min_by(flight_id, struct(length(flight_id), flight_id)) AS flight_id"
    )
    existing_flights = (
        flights.withColumnRenamed("destination", "dest")
        .groupBy(*FLIGHT_KEY)
        .agg(min_flight_id)
    )
    requested_flights = materialize(
        operational.distinct_flights(bookings).join(
            existing_flights, list(FLIGHT_KEY), "left"
        )
    )
    new_flights = with_global_row_number(
        requested_flights.filter("flight_id IS NULL"), ["first_seen"], "earlier"
    )
    new_id = prefixed_label(operational.FLIGHT_PREFIX, col("earlier") + next_flight_no)
    flight_lookup = union_all(
        [
            requested_flights.filter("flight_id IS NOT NULL"),
            new_flights.withColumn("flight_id", new_id),
        ]
    )
    opens_flight_expr = (
        "earlier IS NOT NULL AND passenger_id = first_seen AS opens_flight"
    )
    return lookup_join(bookings, flight_lookup, FLIGHT_KEY).selectExpr(
        *bookings.columns, "flight_id", opens_flight_expr
    )


def _build_journal_entry(
    bookings: DataFrame, stored_tables: Mapping[str, DataFrame], layout: Layout
) -> DataFrame:
    """Return one row per new booking, plus one row with a ``res_id`` per allocated seat."""
    next_ids = _get_next_ids(stored_tables)
    numbered = operational.number_bookings(bookings, _SOURCE_ROW_KEY)
    numbered = numbered.withColumn(
        "passenger_id", col("passenger_id") + next_ids.passenger
    )
    bookings_with_ids = materialize(
        _assign_flight_ids(numbered, stored_tables["flights"], next_ids.flight)
    )
    seat_requests = bookings_with_ids.select(
        "passenger_id", "flight_id", *FLIGHT_KEY, "class", "npass"
    )
    vacant_seats = get_vacant_seats(
        stored_tables["flights"], stored_tables["reservations"], layout
    )
    seats = materialize(
        allocate_seats(seat_requests, layout, ["passenger_id"], vacant_seats)
    )
    seats = with_global_row_number(seats, ["passenger_id", "unit"], "res_id")
    seats = seats.withColumn("res_id", col("res_id") + next_ids.seat)
    return union_all([bookings_with_ids, seats.select(RESERVATIONS.columns)])


def _filter_new_rows(df: DataFrame, table: StoredTable) -> DataFrame:
    return df.join(table.read(), _SOURCE_ROW_KEY, "left_anti") if table.exists() else df


def extend_database(
    spark: SparkSession,
    workbooks_path: str,
    database_dir: str,
    layout: Layout = STANDARD_LAYOUT,
) -> ExtendedDatabase:
    """Append workbook bookings to the tables under ``database_dir``, allocating vacant seats.

    Bookings are ordered by travel date, booking time and source file position. New booking, flight
    and seat ids continue the stored sequences in that order. Requests are keyed by file name and
    row number, so reloading a batch that this job has already loaded is a no-op.
    """
    database = ExtendedDatabase(spark, database_dir)
    database.finish_last_load()
    stored_tables = {name: database.tables.read(name) for name in STORED_DEFINITIONS}
    with small_files_together(spark):
        requests = materialize(
            validate_workbooks(read_workbooks(spark, workbooks_path))
        )
    database.quarantine.append(
        _filter_new_rows(select_rejected(requests), database.quarantine)
    )
    new_bookings = _filter_new_rows(accepted(requests), database.origins)
    if not (database.origins.exists() and new_bookings.isEmpty()):
        database.journal.append(
            _build_journal_entry(new_bookings, stored_tables, layout)
        )
        database.finish_last_load()
    return database
