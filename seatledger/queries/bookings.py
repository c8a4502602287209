"""Queries that transform raw requests into bookings and operational tables."""

from pyspark.sql import DataFrame, SparkSession

from seatledger.operators import cleaning, operational
from seatledger.operators.ordering import deduplicate_by_key
from seatledger.plans.quarantine import Quarantine
from seatledger.plans.travellers import build_traveller_tables
from seatledger.queries import inputs
from seatledger.schemas import FLIGHT_KEY, TRAVELLER_COLUMNS
from seatledger.sources.dataset import read_table
from seatledger.sources.scratch import new_scratch_path


def clean_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete, parseable requests with a nonzero passenger count as typed bookings."""
    return inputs.bookings(spark, data_dir)


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return invalid requests, recording rejection reasons and their counts."""
    quarantine = Quarantine(spark, new_scratch_path(spark, "quarantine"))
    quarantine.replace(
        cleaning.get_rejected_requests(read_table(spark, data_dir, "booking_requests"))
    )
    return quarantine.rows.read()


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw requests by traveller and flight, keeping the first and counting copies."""
    requests = read_table(spark, data_dir, "booking_requests")
    return deduplicate_by_key(
        requests, [*TRAVELLER_COLUMNS, *FLIGHT_KEY], ["row_ord"], copies="copies"
    )


def passenger_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings with their flight ID and consecutive passenger IDs in priority order."""
    numbered_bookings = operational.number_bookings(inputs.bookings(spark, data_dir))
    return operational.passenger_table(
        numbered_bookings, operational.number_flights(numbered_bookings)
    )


def flights_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the booked flights, with IDs assigned in order of first booking."""
    return operational.flights_of(inputs.bookings(spark, data_dir))


def class_capacity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ``class`` and ``seats`` tables and return each requested class's capacity."""
    classes = inputs.create_scratch_table(spark, "class")
    seats = inputs.create_scratch_table(spark, "seats")
    classes.replace(operational.class_table(inputs.bookings(spark, data_dir)))
    seats.replace(operational.seats_table(classes.read()))
    return classes.read().join(seats.read(), "class_type", "left")


def reservations_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one reservation per allocated seat, with consecutive IDs."""
    numbered_bookings = operational.number_bookings(
        inputs.bookings(spark, data_dir).drop(*TRAVELLER_COLUMNS, "age")
    )
    seat_blocks = operational.sold_blocks(
        numbered_bookings, operational.number_flights(numbered_bookings)
    )
    return operational.reservations_table(seat_blocks)


def check_in_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one check-in per allocated seat, timestamped within the day before travel."""
    reservations = reservations_table(spark, data_dir)
    return operational.check_in_table(reservations, operational.scattered_offset())


def resolve_travellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each raw request to a traveller ID, tolerating variations in personal details."""
    requests = read_table(spark, data_dir, "booking_requests")
    return build_traveller_tables(
        requests, new_scratch_path(spark, "travellers")
    ).requests.read()
