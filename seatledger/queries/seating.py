"""Seat allocation and demand analysis queries."""

from pyspark.sql import DataFrame, SparkSession

from seatledger.cabins import Cabin, Layout
from seatledger.operators import allocation, capacity
from seatledger.operators.availability import get_vacant_seats
from seatledger.operators.cleaning import clean_bookings
from seatledger.operators.frames import ensure_parallelism
from seatledger.plans.late_requests import FIRST_DELIVERY, StoredAllocation
from seatledger.queries import inputs
from seatledger.schemas import FLIGHT_KEY
from seatledger.sources.dataset import read_table, read_tables
from seatledger.sources.scratch import new_scratch_path
from seatledger.sources.spreadsheets import parse_workbooks
from seatledger.sources.workbooks import extract_workbook_requests

FOUR_CABIN_LAYOUT = Layout(
    (
        Cabin("economy", "E", 120),
        Cabin("premium", "P", 30),
        Cabin("business", "B", 40),
        Cabin("first", "F", 10),
    )
)

_SEAT_COLUMNS = (*FLIGHT_KEY, "seat_num", "class", "row_ord")


def seats_granted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each booking's queue position and granted seat count, first come, first served."""
    bookings = inputs.bookings(spark, data_dir).select(
        "row_ord", *FLIGHT_KEY, "booking_time", "npass"
    )
    return allocation.seats_granted(bookings).drop("booking_time")


def allocate_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign seat numbers to bookings, overflowing to other cabins when the requested one is full."""
    return allocation.allocate_seats(inputs.bookings(spark, data_dir)).select(
        *_SEAT_COLUMNS, "unit"
    )


def allocate_other_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate seats using a smaller, four-cabin aircraft layout."""
    bookings = inputs.bookings(spark, data_dir)
    return allocation.allocate_seats(bookings, FOUR_CABIN_LAYOUT).select(*_SEAT_COLUMNS)


def allocate_on_stored_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate vacant seats to new bookings without changing existing reservations."""
    vacancies = get_vacant_seats(
        *read_tables(spark, data_dir, "flights", "reservations")
    )
    bookings = inputs.bookings(spark, data_dir)
    return allocation.allocate_seats(bookings, vacancies=vacancies).select(
        *_SEAT_COLUMNS
    )


def class_overflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings seated fully or partially outside their requested cabin."""
    return capacity.class_overflow(
        allocation.allocate_seat_blocks(inputs.bookings(spark, data_dir))
    )


def cabin_fill_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the booking that took each cabin's last seat and the order in which cabins filled."""
    return capacity.cabin_fill_points(
        allocation.allocate_seat_blocks(inputs.bookings(spark, data_dir))
    )


def unmet_demand_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize demand per route that was fulfilled, reassigned to another cabin or rejected."""
    return capacity.unmet_demand_by_route(inputs.bookings(spark, data_dir))


def waitlist_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's backlog when unmet demand rolls over to the next flight."""
    return capacity.waitlist_rollover(inputs.bookings(spark, data_dir))


def merge_late_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving workbook requests and return the initial bookings whose seats changed."""
    stored_allocation = StoredAllocation(spark, new_scratch_path(spark, "allocation"))
    stored_allocation.start(inputs.bookings(spark, data_dir))
    workbooks = parse_workbooks(
        ensure_parallelism(read_table(spark, data_dir, "pnr_workbooks"))
    )
    changes = stored_allocation.merge(
        clean_bookings(extract_workbook_requests(workbooks))
    )
    return changes.filter(changes.delivery == FIRST_DELIVERY).selectExpr(
        "row_no AS row_ord", "seats_before", "seats_after", "seats_kept"
    )
