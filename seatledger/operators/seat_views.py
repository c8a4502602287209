"""Seat-level views that join the stored bookings, flights, reservations and check-ins."""

from pyspark.sql import DataFrame

from seatledger.operators.joins import salted_left_join
from seatledger.schemas import FLIGHTS, WIDE

_BOOKING_JOIN_KEYS = ["passenger_id", "flight_id", "travel_date"]


def join_booking_seats(passenger: DataFrame, reservations: DataFrame) -> DataFrame:
    """Left join bookings to their reserved seats. A booking with no seats appears once."""
    bookings = passenger.selectExpr(
        *_BOOKING_JOIN_KEYS, "npass", "class AS requested_class"
    )
    seats = reservations.selectExpr(
        *_BOOKING_JOIN_KEYS, "res_id", "class AS assigned_class", "seat_num"
    )
    return salted_left_join(bookings, seats, _BOOKING_JOIN_KEYS, "res_id")


def wide_seats(
    passenger: DataFrame, reservations: DataFrame, check_in: DataFrame
) -> DataFrame:
    """Build the sixteen-column wide table, taking ``class`` from the check-in record."""
    seats = salted_left_join(
        passenger.drop("class"),
        reservations.drop("class"),
        _BOOKING_JOIN_KEYS,
        "res_id",
    )
    return salted_left_join(
        seats, check_in, [*_BOOKING_JOIN_KEYS, "seat_num"], "check_in_id"
    ).select(WIDE.columns)


def join_flight_seats(flights: DataFrame, reservations: DataFrame) -> DataFrame:
    """Left join flights to their sold seats. A flight with no sales appears once."""
    flight_seats = salted_left_join(
        flights, reservations.drop("travel_date"), ["flight_id"], "res_id"
    )
    return flight_seats.select(
        *FLIGHTS.columns, "res_id", "passenger_id", "class", "seat_num"
    )
