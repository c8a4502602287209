"""Seat availability queries on stored flights.

Reservations are always aggregated before they are joined to flight details, so a heavily skewed
flight contributes only a few rows to the join.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    posexplode,
    unix_date,
)

from seatledger.cabins import STANDARD_LAYOUT, Layout
from seatledger.functions.literals import constant_array, string_literal
from seatledger.functions.temporal import (
    TimestampLike,
    to_calendar_date,
    timestamp_literal,
)
from seatledger.operators.frames import union_all
from seatledger.operators.joins import lookup_join
from seatledger.operators.ordering import with_preceding_aggregates, running_min, top_k
from seatledger.schemas import FLIGHT_KEY, ROUTE_KEY
from seatledger.sources.scratch import materialize

_MAX_BROADCAST_FLIGHTS = 100_000


def seats_sold(reservations: DataFrame, by: str = "flight_id") -> DataFrame:
    """Count non-null seat labels per flight or booking. A seat sold twice counts twice."""
    return reservations.groupBy(by).agg(count("seat_num").alias("seats_sold"))


def with_seats_available(
    flights: DataFrame, reservations: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Add ``seats_sold`` and ``seats_available``, which is negative on an oversold flight."""
    flight_sales = flights.join(seats_sold(reservations), "flight_id", "left").fillna(
        0, ["seats_sold"]
    )
    return flight_sales.withColumn(
        "seats_available", layout.capacity - col("seats_sold")
    )


def _filter_by_route(flights: DataFrame, source: str, destination: str) -> DataFrame:
    return flights.filter(
        (col("source") == source) & (col("destination") == destination)
    )


def seat_availability(
    flights: DataFrame,
    reservations: DataFrame,
    source: str,
    destination: str,
    limit: int = 100,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Return available seat counts for the earliest flights on a route, including full flights."""
    earliest = top_k(
        _filter_by_route(flights, source, destination),
        ["travel_date", "flight_id"],
        limit,
    )
    if limit <= _MAX_BROADCAST_FLIGHTS:
        reservations = reservations.join(broadcast(earliest), "flight_id", "left_semi")
    return with_seats_available(earliest, reservations, layout).select(
        "place", "flight_id", "seats_available"
    )


def next_available_flight(
    flights: DataFrame,
    reservations: DataFrame,
    source: str,
    destination: str,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Return the earliest flight on a route with an available seat (at most one row)."""
    dated_flights = _filter_by_route(flights, source, destination).filter(
        "travel_date IS NOT NULL"
    )
    return (
        with_seats_available(dated_flights, reservations, layout)
        .filter("seats_available > 0")
        .select("flight_id", "travel_date", "seats_available")
        .orderBy("travel_date", "flight_id")
        .limit(1)
    )


def next_available_by_cabin(
    flights: DataFrame,
    reservations: DataFrame,
    start: TimestampLike,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Return the first flight at or after ``start`` with an available seat, per route and cabin."""
    cabins = constant_array(
        [{"class": cabin.name, "size": cabin.seats} for cabin in layout.cabins],
        "struct<class: string, size: bigint>",
    )
    cabin_sales = (
        reservations.filter(col("class").isin(layout.names))
        .groupBy("flight_id", "class")
        .agg(count("seat_num").alias("sold"))
    )
    offer = expr(
        "if(seats_available > 0, struct(travel_date, flight_id, seats_available), NULL)"
    )
    return (
        flights.dropna(subset=["source", "destination"])
        .filter(col("travel_date") >= timestamp_literal(start))
        .select("*", inline(cabins))
        .join(cabin_sales, ["flight_id", "class"], "left")
        .selectExpr("*", "size - coalesce(sold, 0) AS seats_available")
        .groupBy("source", "destination", "class")
        .agg(F.min(offer).alias("offer"))
        .select("*", "offer.flight_id", "offer.travel_date", "offer.seats_available")
        .drop("offer")
    )


def _seat_map(layout: Layout) -> Column:
    """Return an array of all seats in the layout with their cabins, indexed by ``seat_no``."""
    seats = [
        {"class": c.name, "seat_num": label}
        for c in layout.cabins
        for label in c.labels
    ]
    return constant_array(seats, "struct<class: string, seat_num: string>")


def is_seat_label(layout: Layout = STANDARD_LAYOUT) -> Column:
    """Check whether ``seat_num`` exactly matches a seat label in the layout."""
    labels = (
        string_literal(label) for cabin in layout.cabins for label in cabin.labels
    )
    return expr(f"seat_num IN ({', '.join(labels)})")


def _count_sales_per_seat(reservations: DataFrame, layout: Layout) -> DataFrame:
    """Count sales per flight and seat, ignoring labels that are not in the layout."""
    seat_map = reservations.sparkSession.range(0, 1, 1, 1).select(
        posexplode(_seat_map(layout)["seat_num"]).alias("seat_no", "seat_num")
    )
    return (
        reservations.join(broadcast(seat_map), "seat_num")
        .groupBy("flight_id", "seat_no")
        .agg(count("*").alias("times_sold"))
    )


def seat_inventory(
    flights: DataFrame, reservations: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Return every seat of every flight with the number of times it was sold.

    Flights are exploded into seats only after the join, so the large result is not shuffled.
    """
    sales = (
        _count_sales_per_seat(reservations, layout)
        .groupBy("flight_id")
        .agg(
            expr("map_from_entries(collect_list(struct(seat_no, times_sold))) AS sales")
        )
    )
    return (
        flights.join(sales, "flight_id", "left")
        .select(
            "flight_id", "sales", posexplode(_seat_map(layout)).alias("seat_no", "seat")
        )
        .selectExpr("flight_id", "seat.*", "coalesce(sales[seat_no], 0) AS times_sold")
    )


def get_vacant_seats(
    flights: DataFrame,
    reservations: DataFrame,
    layout: Layout = STANDARD_LAYOUT,
    flight_key: Sequence[str] = FLIGHT_KEY,
) -> DataFrame:
    """Return free seat numbers per cabin on flights with sold seats, for ``allocate_seat_blocks``.

    If a flight is stored under several IDs, a seat sold under any of them counts as taken.
    """
    offsets = accumulate((cabin.seats for cabin in layout.cabins), initial=0)
    vacant_sql = ", ".join(
        f"array_except(sequence(1, {cabin.seats}), transform(taken, no -> no - {offset} + 1))"
        for cabin, offset in zip(layout.cabins, offsets)
    )
    return (
        _count_sales_per_seat(reservations, layout)
        .join(flights.withColumnRenamed("destination", "dest"), "flight_id")
        .groupBy(*flight_key)
        .agg(collect_set("seat_no").alias("taken"))
        .selectExpr(*flight_key, f"array({vacant_sql}) AS vacant")
    )


def find_rebooking_options(
    passenger: DataFrame,
    flights: DataFrame,
    reservations: DataFrame,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Find the next flight on the same route with room for each booking's missing seats.

    This avoids joining each booking to every flight on its route. Requested dates and flights with
    enough room are unioned into one timeline per route and missing seat count (at most
    ``layout.capacity`` timelines per route). Each date is matched to the first flight after it.
    """
    timeline_key = [*ROUTE_KEY, "seats_missing"]
    unfulfilled = materialize(
        passenger.join(
            seats_sold(reservations, by="passenger_id"), "passenger_id", "left"
        )
        .filter("npass > coalesce(seats_sold, 0)")
        .selectExpr(
            "passenger_id",
            *FLIGHT_KEY,
            "npass - coalesce(seats_sold, 0) AS seats_missing",
        )
    )
    requests = unfulfilled.filter(col("seats_missing") <= layout.capacity).dropna(
        subset=list(FLIGHT_KEY)
    )
    route_shortfalls = requests.groupBy(*ROUTE_KEY).agg(
        collect_set("seats_missing").alias("needs")
    )
    open_flights = (
        with_seats_available(
            flights.withColumnRenamed("destination", "dest"), reservations, layout
        )
        .filter("travel_date IS NOT NULL AND seats_available > 0")
        .selectExpr(
            *FLIGHT_KEY, "struct(travel_date, flight_id, seats_available) AS flight"
        )
    )
    offers = (
        lookup_join(open_flights, route_shortfalls, ROUTE_KEY, "inner")
        .select(*FLIGHT_KEY, "flight", explode("needs").alias("seats_missing"))
        .filter("seats_missing <= flight.seats_available")
    )
    timeline = (
        union_all([offers, requests])
        .groupBy(*timeline_key, "travel_date", isnotnull("flight").alias("is_offer"))
        .agg(F.min("flight").alias("flight"))
    )
    # Sort by descending time, with requests before flights on ties, so the flights preceding
    # a request are exactly those that depart strictly later.
    matches = with_preceding_aggregates(
        timeline.withColumn(
            "days_back", -unix_date(to_calendar_date(col("travel_date")))
        ),
        groups=timeline_key,
        section="days_back",
        order=[desc("travel_date"), "is_offer"],
        offer=running_min(col("flight")),
    ).filter("NOT is_offer")
    return unfulfilled.join(matches, [*timeline_key, "travel_date"], "left").selectExpr(
        "passenger_id",
        "seats_missing",
        "offer.flight_id AS offer_flight_id",
        "offer.travel_date AS offer_travel_date",
        "offer.seats_available",
    )
