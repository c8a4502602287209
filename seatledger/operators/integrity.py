"""Audits and repairs for integrity constraints that the database does not declare."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnull,
    lit,
    nullif,
    trim,
    when,
)

from seatledger.cabins import STANDARD_LAYOUT, Layout
from seatledger.functions.text import ascii_upper
from seatledger.operators.allocation import allocate_seats
from seatledger.operators.availability import is_seat_label, get_vacant_seats
from seatledger.operators.frames import union_all
from seatledger.operators.joins import flag_matches, lookup_join
from seatledger.operators.profiling import compare_rows
from seatledger.schemas import FLIGHT_KEY, SOLD_SEAT_KEY
from seatledger.sources.scratch import materialize


def _find_rule_violations(df: DataFrame, id_column: str, **rules: str) -> DataFrame:
    """Return one row per violation. Each rule is a SQL predicate that is true for invalid rows."""
    stack_args = ", ".join(
        f"'{rule}', {condition}" for rule, condition in rules.items()
    )
    rule_results = df.selectExpr(
        f"stack({len(rules)}, {stack_args}) AS (rule, broken)", id_column
    )
    return rule_results.filter("broken").selectExpr("rule", f"{id_column} AS row_id")


def check_referential_integrity(
    passenger: DataFrame,
    flights: DataFrame,
    reservations: DataFrame,
    check_in: DataFrame,
) -> DataFrame:
    """Find orphaned rows and flight date mismatches, returning one row per ``rule`` violation."""
    flight_lookup = flights.selectExpr(
        "flight_id", "travel_date AS flight_date", "true AS has_flight"
    )
    booking_lookup = passenger.selectExpr("passenger_id", "true AS has_booking")
    reservations_with_flight = reservations.join(flight_lookup, "flight_id", "left")
    return union_all(
        [
            _find_rule_violations(
                passenger.join(flight_lookup, "flight_id", "left"),
                "passenger_id",
                passenger_flight="has_flight IS NULL",
            ),
            _find_rule_violations(
                reservations_with_flight.join(booking_lookup, "passenger_id", "left"),
                "res_id",
                reservation_flight="has_flight IS NULL",
                reservation_passenger="has_booking IS NULL",
                reservation_date="has_flight AND travel_date IS DISTINCT FROM flight_date",
            ),
            _find_rule_violations(
                flag_matches(check_in, reservations, SOLD_SEAT_KEY, "has_seat"),
                "check_in_id",
                check_in_seat="NOT has_seat",
            ),
        ]
    )


def find_double_booked_seats(reservations: DataFrame) -> DataFrame:
    """Return the seats sold more than once, with the number of distinct bookings for each."""
    return (
        reservations.filter("flight_id IS NOT NULL AND seat_num IS NOT NULL")
        .groupBy("flight_id", "seat_num")
        .agg(
            count("*").alias("times_sold"),
            count_distinct("passenger_id").alias("bookings"),
            F.min("res_id").alias("first_res_id"),
            F.max("res_id").alias("last_res_id"),
        )
        .filter("times_sold > 1")
    )


def find_duplicate_flights(flights: DataFrame) -> DataFrame:
    """Map each duplicate flight id to the lowest id with the same route and travel date."""
    natural_key = ["source", "destination", "travel_date"]
    canonical_id = expr(
        "min_by(flight_id, struct(length(flight_id), flight_id)) AS kept_flight_id"
    )
    duplicates = (
        flights.groupBy(natural_key)
        .agg(canonical_id, count("*").alias("ids"))
        .filter("ids > 1")
    )
    return (
        lookup_join(flights, duplicates, natural_key, "inner")
        .filter("flight_id != kept_flight_id")
        .select("flight_id", "kept_flight_id", *natural_key)
    )


def audit_allocation(
    passenger: DataFrame, reservations: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Return the bookings whose stored seats differ from the expected allocation.

    Passenger ids are in priority order, so rerunning the allocation by id shows where the tables
    have been modified since they were loaded. A seat only counts as a match if it also has the
    booking's ``flight_id``.
    """
    actual = reservations.select(*SOLD_SEAT_KEY).dropna(
        subset=["passenger_id", "seat_num"]
    )
    expected = allocate_seats(
        passenger.dropna(subset=list(FLIGHT_KEY)), layout, ["passenger_id"]
    )
    return (
        compare_rows(expected, actual, by=["passenger_id"])
        .filter("NOT lossless")
        .selectExpr(
            "passenger_id",
            "original_rows AS seats_due",
            "rebuilt_rows AS seats_held",
            "original_rows - lost_rows AS seats_matching",
        )
    )


def resolve_seat_claims(
    reservations: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Flag whether each reservation ``keeps`` its seat, and assign a ``new_seat_num`` if not.

    Each valid seat on a ``flight_id`` goes to the lowest ``res_id``. The rest are reassigned in id
    order by the standard allocation rule, and get null once the flight is full.
    """
    valid = reservations.filter(is_seat_label(layout))
    retained = valid.groupBy("flight_id", "seat_num").agg(
        F.min("res_id").alias("res_id")
    )
    requests = reservations.selectExpr("res_id", "flight_id", "class", "1 AS npass")
    displaced = materialize(requests.join(retained, "res_id", "left_anti"))
    flight_key = ["flight_id"]
    vacant_seats = get_vacant_seats(
        displaced.select(flight_key).distinct(), valid, layout, flight_key
    )
    reassignments = allocate_seats(
        displaced, layout, ["res_id"], vacant_seats, flight_key
    )
    updates = displaced.selectExpr("res_id", "false AS keeps").join(
        reassignments.selectExpr("res_id", "seat_num AS new_seat_num"), "res_id", "left"
    )
    return reservations.join(updates, "res_id", "left").withColumn(
        "keeps", isnull("keeps")
    )


def reseat_conflicts(
    flights: DataFrame, reservations: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Assign a vacant seat to each reservation whose seat was already sold or does not exist.

    Duplicate ids of the same flight share one seat inventory. Every other id has its own, even if
    it is missing from ``flights``. Reservations with a null ``flight_id`` get no new seat.
    """
    sold = reservations.filter("seat_num IS NOT NULL").withColumn(
        "own_id", col("flight_id")
    )
    canonical_ids = find_duplicate_flights(flights).select(
        "flight_id", "kept_flight_id"
    )
    remapped = lookup_join(
        sold.filter("flight_id IS NOT NULL"), canonical_ids, ["flight_id"]
    )
    remapped = remapped.withColumn("flight_id", coalesce("kept_flight_id", "flight_id"))
    unassignable = sold.filter(isnull("flight_id") & ~is_seat_label(layout))
    return union_all(
        [resolve_seat_claims(remapped, layout).filter("NOT keeps"), unassignable]
    ).select(
        "res_id",
        col("own_id").alias("flight_id"),
        "seat_num",
        when(is_seat_label(layout), "sold_before")
        .otherwise("no_such_seat")
        .alias("reason"),
        "new_seat_num",
    )


def find_unknown_airport_codes(requests: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the requested codes that are missing from ``airports.iata_code``, with usage counts.

    ``near_match`` flags codes that match when case and surrounding spaces are ignored.
    """

    def normalize_code(column: str) -> Column:
        return nullif(ascii_upper(trim(column)), lit("")).alias("tidy_code")

    unknown_codes = (
        requests.selectExpr("stack(2, source, true, dest, false) AS (code, departs)")
        .filter("code IS NOT NULL")
        .groupBy("code")
        .agg(
            expr("count_if(departs) AS as_source"),
            expr("count_if(NOT departs) AS as_dest"),
        )
        .join(airports, expr("code = iata_code"), "left_anti")
        .select("*", normalize_code("code"))
    )
    known_codes = airports.select(normalize_code("iata_code"))
    return flag_matches(unknown_codes, known_codes, ["tidy_code"], "near_match").drop(
        "tidy_code"
    )
