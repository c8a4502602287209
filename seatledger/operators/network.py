"""Shortest-path searches over the route network, adding one leg per iteration until convergence."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, struct

from seatledger.cabins import STANDARD_LAYOUT, Layout
from seatledger.functions.temporal import TimestampLike, timestamp_literal
from seatledger.operators.availability import with_seats_available
from seatledger.sources.scratch import materialize


def _find_shortest_paths(
    first_legs: DataFrame, extend_paths: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the best path to each ``airport``, defined as the minimum ``way`` struct.

    ``extend_paths`` adds one leg to each path. Each iteration expands only the airports whose path
    just improved, and materializes its result to keep the query plan from growing.
    """
    paths = first_legs.withColumn("is_new", lit(True))
    while True:
        best_paths = materialize(
            paths.groupBy("airport")
            .agg(F.min(struct("way", "is_new")).alias("best"))
            .select("airport", "best.*")
        )
        frontier = best_paths.filter("is_new")
        if frontier.isEmpty():
            return best_paths.select("airport", "way.*")
        new_paths = extend_paths(frontier).withColumn("is_new", lit(True))
        paths = best_paths.withColumn("is_new", lit(False)).unionByName(new_paths)


def route_reachability(flights: DataFrame, origin: str) -> DataFrame:
    """Return each airport reachable from ``origin``, with its minimum ``legs`` and previous stop.

    If several paths are equally short, ``via`` is the previous stop with the lowest airport code.
    """
    edges = materialize(
        flights.filter(isnotnull("source") & (col("destination") != origin))
        .select("source", "destination")
        .distinct()
    )

    def build_paths(legs: DataFrame, leg_count_sql: str) -> DataFrame:
        return legs.selectExpr(
            "destination AS airport",
            f"named_struct('legs', {leg_count_sql}, 'via', source) AS way",
        )

    return _find_shortest_paths(
        build_paths(edges.filter(col("source") == origin), "1"),
        lambda frontier: build_paths(
            edges.join(frontier, expr("source = airport")), "way.legs + 1"
        ),
    )


def earliest_connection(
    flights: DataFrame,
    reservations: DataFrame,
    origin: str,
    start_time: TimestampLike,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Find the earliest connection from ``origin`` to each airport on flights with available seats.

    The first leg departs at or after ``start_time``, and each later leg departs strictly after the
    previous one.
    """
    upcoming_flights = flights.filter(
        isnotnull("source")
        & (col("destination") != origin)
        & (col("travel_date") >= timestamp_literal(start_time))
    )
    available_flights = materialize(
        with_seats_available(upcoming_flights, reservations, layout).filter(
            "seats_available > 0"
        )
    )

    def build_paths(legs: DataFrame) -> DataFrame:
        return legs.selectExpr(
            "destination AS airport",
            "named_struct('reached_at', travel_date, 'last_flight_id', flight_id) AS way",
        )

    is_valid_connection = expr("source = airport AND travel_date > way.reached_at")
    return _find_shortest_paths(
        build_paths(available_flights.filter(col("source") == origin)),
        lambda frontier: build_paths(
            available_flights.join(frontier, is_valid_connection)
        ),
    )
