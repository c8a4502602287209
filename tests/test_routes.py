"""Example-based tests for route reachability, connection and rebooking searches."""

from datetime import datetime

from seatledger import Cabin, Layout
from seatledger.operators.availability import find_rebooking_options
from seatledger.operators.network import earliest_connection, route_reachability
from seatledger.schemas import FLIGHTS

THREE_SEAT_LAYOUT = Layout((Cabin("economy", "E", 3),))


def at(day, hour=0):
    return datetime(2100, 1, day, hour)


def sold(spark, *flight_ids):
    rows = [(flight_id, 99, "E1") for flight_id in flight_ids]
    return spark.createDataFrame(
        rows, "flight_id string, passenger_id bigint, seat_num string"
    )


def test_reachability_traverses_long_path_with_cycle(spark):
    edges = [(str(n), str(n + 1)) for n in range(12)] + [
        ("12", "0"),
        ("5", "5"),
        ("far", "3"),
    ]
    flights = spark.createDataFrame(
        [("F1", *edge, None) for edge in edges], FLIGHTS.schema
    )
    reachable = route_reachability(flights, "0").orderBy("legs").collect()
    assert [tuple(row) for row in reachable] == [
        (str(n), n, str(n - 1)) for n in range(1, 13)
    ]


def test_earlier_indirect_route_enables_onward_connections(spark):
    timetable = [
        ("full", "A", "C", at(1)),
        ("direct", "A", "C", at(9)),
        ("out", "A", "B", at(1)),
        ("same moment", "B", "C", at(1)),
        ("detour", "B", "C", at(2)),
        ("onward", "C", "D", at(3)),
    ]
    flights = spark.createDataFrame(timetable, FLIGHTS.schema)
    seats = sold(spark, *["full"] * 3)
    connections = earliest_connection(flights, seats, "A", at(1), THREE_SEAT_LAYOUT)
    assert sorted(map(tuple, connections.collect())) == [
        ("B", at(1), "out"),
        ("C", at(2), "detour"),
        ("D", at(3), "onward"),
    ]


def test_rebooking_requires_later_departure_and_capacity_for_whole_party(
    spark, many_partitions
):
    timetable = [("F1", at(1)), ("F2", at(1, 8)), ("F9", at(20)), ("F10", at(20))]
    flights = spark.createDataFrame(
        [(f, "A", "B", day) for f, day in timetable], FLIGHTS.schema
    )
    passenger = spark.createDataFrame(
        [(party_size, "A", "B", at(1), party_size) for party_size in (1, 3, 4)],
        "passenger_id bigint, source string, dest string, travel_date timestamp_ntz, npass bigint",
    )
    offers = find_rebooking_options(
        passenger, flights, sold(spark, "F2"), THREE_SEAT_LAYOUT
    )
    assert dict(offers.select("seats_missing", "offer_flight_id").collect()) == {
        1: "F2",
        3: "F10",
        4: None,
    }
