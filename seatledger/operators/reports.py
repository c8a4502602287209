"""Demand and occupancy reports over the stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_add, desc

from seatledger.cabins import STANDARD_LAYOUT, Layout
from seatledger.functions.temporal import (
    TimestampLike,
    to_calendar_date,
    timestamp_literal,
    start_of_week,
)
from seatledger.operators.availability import seats_sold, with_seats_available
from seatledger.operators.joins import flag_matches
from seatledger.operators.ordering import top_n_per_group, top_k
from seatledger.schemas import FLIGHT_KEY, ROUTE_KEY, SOLD_SEAT_KEY


def filter_bookings(
    bookings: DataFrame,
    source: str | None = None,
    dest: str | None = None,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Filter bookings by route and inclusive travel date range. Each filter is optional."""
    if source is not None:
        bookings = bookings.filter(col("source") == source)
    if dest is not None:
        bookings = bookings.filter(col("dest") == dest)
    if start is not None:
        bookings = bookings.filter(col("travel_date") >= timestamp_literal(start))
    if end is not None:
        bookings = bookings.filter(col("travel_date") <= timestamp_literal(end))
    return bookings


def flight_schedule(
    passenger: DataFrame,
    source: str,
    dest: str,
    start: TimestampLike,
    end: TimestampLike,
) -> DataFrame:
    """Return the booked flights between two airports from ``start`` to ``end``, inclusive."""
    bookings = filter_bookings(passenger, source, dest, start, end)
    return bookings.select("flight_id", *FLIGHT_KEY).distinct()


def _route_ranking_order() -> list:
    return [desc("total_requests"), *ROUTE_KEY]


def top_routes(
    passenger: DataFrame, start_date: TimestampLike, end_date: TimestampLike, k: int = 3
) -> DataFrame:
    """Return the ``k`` routes with the most bookings (not seats) in an inclusive date range."""
    start = to_calendar_date(timestamp_literal(start_date)).cast("timestamp_ntz")
    end_exclusive = date_add(to_calendar_date(timestamp_literal(end_date)), 1).cast(
        "timestamp_ntz"
    )
    in_range = passenger.filter(
        (col("travel_date") >= start) & (col("travel_date") < end_exclusive)
    )
    route_counts = in_range.groupBy(*ROUTE_KEY).agg(count("*").alias("total_requests"))
    return top_k(route_counts, _route_ranking_order(), k)


def weekly_top_routes(
    passenger: DataFrame, week_anchor: TimestampLike, k: int = 3
) -> DataFrame:
    """Return the ``k`` busiest routes per week and their share of that week's bookings.

    Weeks are seven-day tumbling windows aligned to ``week_anchor``.
    """
    route_counts = (
        passenger.filter("travel_date IS NOT NULL")
        .groupBy(
            start_of_week(col("travel_date"), week_anchor).alias("week_start"),
            *ROUTE_KEY,
        )
        .agg(count("*").alias("total_requests"))
    )
    weekly_totals = route_counts.groupBy("week_start").agg(
        F.sum("total_requests").alias("week_requests")
    )
    busiest_routes = top_n_per_group(
        route_counts, ["week_start"], _route_ranking_order(), k
    )
    return busiest_routes.join(weekly_totals, "week_start").selectExpr(
        "week_start",
        "place",
        *ROUTE_KEY,
        "total_requests",
        "total_requests / week_requests AS share",
    )


def flight_occupancy(
    reservations: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Return occupancy per flight with reservations. ``percent_full`` is a fraction (1 = full)."""
    occupancy = F.round(col("seats_sold") / layout.capacity, 4)
    return seats_sold(reservations).select("flight_id", occupancy.alias("percent_full"))


def route_occupancy(
    flights: DataFrame, reservations: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Return the average occupancy per route, counting flights with no sales as empty."""
    return (
        with_seats_available(flights, reservations, layout)
        .groupBy("source", "destination")
        .agg(count("*").alias("flights"), F.sum("seats_sold").alias("seats_sold"))
        .selectExpr("*", f"seats_sold / (flights * {layout.capacity}) AS avg_occupancy")
    )


def flag_no_shows(reservations: DataFrame, check_in: DataFrame) -> DataFrame:
    """Add a ``no_show`` flag to reservations, dropping any with a null flight, booking or seat."""
    flagged = flag_matches(
        reservations.dropna(subset=list(SOLD_SEAT_KEY)), check_in, SOLD_SEAT_KEY, "came"
    )
    return flagged.withColumn("no_show", ~col("came")).drop("came")


def no_show_rates(
    flights: DataFrame, reservations: DataFrame, check_in: DataFrame
) -> DataFrame:
    """Return the count and rate of sold seats with no check-in, per route and cabin."""
    cabin_counts = (
        flag_no_shows(reservations, check_in)
        .groupBy("flight_id", "class")
        .agg(count("*").alias("seats_sold"), count_if("no_show").alias("no_shows"))
    )
    return (
        cabin_counts.join(flights, "flight_id")
        .groupBy("source", "destination", "class")
        .agg(
            F.sum("seats_sold").alias("seats_sold"), F.sum("no_shows").alias("no_shows")
        )
        .selectExpr("*", "no_shows / seats_sold AS no_show_rate")
    )
