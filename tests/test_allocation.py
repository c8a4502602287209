"""Test seat allocation against worked examples and a brute-force reference implementation."""

import random
from collections import defaultdict
from datetime import datetime

import pytest

from seatledger import STANDARD_LAYOUT, Cabin, Layout
from seatledger.operators import integrity
from seatledger.operators.allocation import allocate_seats, allocate_seat_blocks
from seatledger.operators.cleaning import clean_bookings
from seatledger.plans.late_requests import StoredAllocation
from seatledger.queries import audits, bookings, bookings_sql, inputs, seating
from seatledger.schemas import FLIGHT_KEY, FLIGHTS, PASSENGER, RESERVATIONS
from seatledger.sources.dataset import read_table
from seatledger.sources.spreadsheets import parse_workbooks
from seatledger.sources.workbooks import extract_workbook_requests
from tests import brute_force
from tests.helpers import assert_rows, collect_records

SCHEMA = """row_ord bigint, source string, dest string, travel_date timestamp_ntz,
    booking_time string, class string, npass bigint"""


def make_booking(row_ord, cabin, npass, dest="LAX"):
    flight = {"source": "EWR", "dest": dest, "travel_date": datetime(2100, 1, 1)}
    request = {"booking_time": "09:00:00", "class": cabin, "npass": npass}
    return {"row_ord": row_ord, **flight, **request}


def test_overflow_uses_first_available_cabin_and_displaces_later_requests(spark):
    requests = [
        ("economy", 148),
        ("economy", 5),
        ("first", 50),
        ("premium", 2),
        ("business", -1),
        ("business", 100),
        ("first", 1),
    ]
    requests_df = spark.createDataFrame(
        [make_booking(i, *request) for i, request in enumerate(requests)], SCHEMA
    )
    blocks = allocate_seat_blocks(requests_df).orderBy("first_unit").collect()
    assert [(b.row_ord, b.prefix, b.numbers[0], b.numbers[-1]) for b in blocks] == [
        (0, "E", 1, 148),
        (1, "E", 149, 150),
        (1, "F", 1, 3),
        (2, "F", 4, 50),
        (2, "B", 1, 3),
        (3, "B", 4, 5),
        (5, "B", 6, 100),
    ]


@pytest.mark.parametrize(
    "sizes", [(7,), (3, 9), (5, 1, 8), (4, 6, 2, 5, 3, 1), (700, 500)], ids=str
)
def test_allocation_matches_brute_force_across_layouts(spark, sizes):
    names = "abcdef"[: len(sizes)]
    layout = Layout(
        tuple(Cabin(n, n.upper(), size) for n, size in zip(names, sizes)), names[-1]
    )
    rng = random.Random(0)
    num_flights = 6_000 // layout.capacity // 2
    queue = [
        make_booking(
            i, rng.choice([*names, "?"]), rng.choice([-1, 1, 1, 2, 5]), str(flight)
        )
        for i, flight in enumerate(
            rng.choices(range(num_flights), range(1, num_flights + 1), k=3_000)
        )
    ]
    expected = []
    sold_by_dest = dict.fromkeys((request["dest"] for request in queue), 0)
    for request, seats in zip(queue, brute_force.allocate(queue, layout)):
        for cabin, label in seats:
            sold_by_dest[request["dest"]] += 1
            seat = {
                "class": cabin,
                "seat_num": label,
                "unit": sold_by_dest[request["dest"]],
            }
            expected.append(request | seat)
    seats = allocate_seats(spark.createDataFrame(queue, SCHEMA), layout)
    assert_rows(seats.select("row_ord", "class", "seat_num", "unit"), expected)


@pytest.mark.parametrize(
    "cabins",
    [
        (Cabin("first", "F", 5),),
        (Cabin("economy", "E", 0),),
        (Cabin("economy", "E", 5), Cabin("economy", "F", 5)),
        (Cabin("economy", "E", 11), Cabin("first", "E1", 1)),
    ],
    ids=["no default cabin", "no seats", "repeated name", "shared label"],
)
def test_rejects_invalid_layouts(cabins):
    with pytest.raises(ValueError):
        Layout(cabins)


def test_every_seat_has_check_in_within_24_hours_before_travel(spark, awkward):
    check_ins_df = bookings.check_in_table(spark, awkward.folder)
    seats = awkward.sql(bookings_sql.RESERVATIONS_TABLE)
    assert_rows(
        check_ins_df.drop("check_in_date").withColumnRenamed("check_in_id", "res_id"),
        seats,
    )
    lead_times = [
        (r["travel_date"] - r["check_in_date"]).total_seconds()
        for r in collect_records(check_ins_df)
    ]
    assert all(seconds.is_integer() for seconds in lead_times)
    assert {seconds // 3_600 for seconds in lead_times} == set(range(24))


def test_audit_reports_bookings_with_mismatched_seats(spark, dataset):
    queue = dataset.sql(
        "FROM passenger WHERE source || dest || travel_date || npass IS NOT NULL ORDER BY 1"
    )
    expected_seats = defaultdict(set)
    actual_seats = defaultdict(set)
    for request, seats in zip(queue, brute_force.allocate(queue)):
        expected_seats[request["passenger_id"]] = {
            (request["flight_id"], label) for _, label in seats
        }
    for seat in dataset.sql(
        "FROM reservations WHERE passenger_id || seat_num IS NOT NULL"
    ):
        actual_seats[seat["passenger_id"]].add((seat["flight_id"], seat["seat_num"]))
    expected = [
        {
            "passenger_id": passenger_id,
            "seats_due": len(expected_seats[passenger_id]),
            "seats_held": len(actual_seats[passenger_id]),
            "seats_matching": len(
                expected_seats[passenger_id] & actual_seats[passenger_id]
            ),
        }
        for passenger_id in {*expected_seats, *actual_seats}
        if expected_seats[passenger_id] != actual_seats[passenger_id]
    ]
    assert_rows(audits.allocation_audit(spark, dataset.folder), expected)


def test_conflicting_reservations_move_to_free_seats(spark, dataset):
    valid_labels = {label for cabin in STANDARD_LAYOUT.cabins for label in cabin.labels}
    occupied_seats, conflicts = set(), []
    for seat in dataset.sql(
        """SELECT res_id, class, seat_num, flight_id, source, destination AS dest, f.travel_date,
            (flight_id IS NOT NULL)::INT AS npass
        FROM reservations LEFT JOIN flights f USING (flight_id)
        WHERE seat_num IS NOT NULL ORDER BY res_id"""
    ):
        if None in brute_force.values_of(seat, FLIGHT_KEY):
            seat |= {"source": seat["flight_id"], "dest": None, "travel_date": None}
        seat_key = (brute_force.values_of(seat, FLIGHT_KEY), seat["seat_num"])
        if seat["seat_num"] not in valid_labels:
            conflicts.append(seat | {"reason": "no_such_seat"})
        elif seat_key in occupied_seats and seat["flight_id"] is not None:
            conflicts.append(seat | {"reason": "sold_before"})
        occupied_seats.add(seat_key)
    for seat, new_seats in zip(
        conflicts, brute_force.allocate(conflicts, taken=occupied_seats)
    ):
        seat["new_seat_num"] = new_seats[0][1] if new_seats else None
    assert_rows(audits.reseat_conflicts(spark, dataset.folder), conflicts)


def sold(spark, *seats):
    """Build economy reservations from (flight, seat label) pairs, with passenger_id = res_id."""
    rows = [
        (n, flight, n, "economy", None, label)
        for n, (flight, label) in enumerate(seats)
    ]
    return spark.createDataFrame(rows, RESERVATIONS.schema)


def test_audit_flags_correct_seat_label_on_wrong_flight(spark):
    flight = {"source": "EWR", "dest": "LAX", "travel_date": datetime(2100, 1, 2)}
    passenger_rows = [
        flight | {"passenger_id": n, "npass": 1, "flight_id": "F1"} for n in range(3)
    ]
    passenger_df = spark.createDataFrame(passenger_rows, PASSENGER.schema)
    reservations_df = sold(spark, ("F1", "E1"), ("F2", "E2"), (None, "E3"))
    audit_df = integrity.audit_allocation(passenger_df, reservations_df)
    assert sorted(audit_df.collect()) == [(1, 1, 1, 0), (2, 1, 1, 0)]


def test_conflicts_on_unknown_incomplete_and_duplicate_flights(spark):
    travel_date = datetime(2100, 1, 2)
    flight_rows = [("F1", "A", "B", travel_date), ("F2", "A", "B", travel_date)]
    flight_rows += [("F3", "A", None, travel_date), ("F4", "A", None, travel_date)]
    seats = [
        (flight, "E1")
        for flight in ("F1", "F2", "F3", "F3", "F4", "F9", "F9", None, None)
    ]
    conflicts_df = integrity.reseat_conflicts(
        spark.createDataFrame(flight_rows, FLIGHTS.schema),
        sold(spark, *seats, (None, "E0")),
    )
    assert sorted(conflicts_df.collect()) == [
        (1, "F2", "E1", "sold_before", "E2"),
        (3, "F3", "E1", "sold_before", "E2"),
        (6, "F9", "E1", "sold_before", "E2"),
        (9, None, "E0", "no_such_seat", None),
    ]


def build_combined_queue(dataset):
    initial_requests = brute_force.clean_requests(dataset.rows("booking_requests"))
    late_requests = brute_force.clean_requests(
        brute_force.workbook_requests(dataset.rows("pnr_workbooks"))
    )
    all_requests = [
        b | {"delivery": 0, "file_name": "", "row_no": b["row_ord"]}
        for b in initial_requests
    ]
    all_requests += [b | {"delivery": 1} for b in late_requests]
    sort_keys = ("booking_time", "delivery", "file_name", "row_no")
    return sorted(
        all_requests, key=lambda request: brute_force.values_of(request, sort_keys)
    )


def test_merge_late_requests_reports_bookings_with_changed_seats(spark, dataset):
    queue = build_combined_queue(dataset)
    initial_requests = [request for request in queue if not request["delivery"]]
    seats_after_merge = [
        seats
        for b, seats in zip(queue, brute_force.allocate(queue))
        if not b["delivery"]
    ]
    expected = [
        {
            "row_ord": request["row_ord"],
            "seats_before": len(old),
            "seats_after": len(new),
            "seats_kept": len(set(old) & set(new)),
        }
        for request, old, new in zip(
            initial_requests, brute_force.allocate(initial_requests), seats_after_merge
        )
        if set(old) != set(new)
    ]
    assert expected
    assert_rows(seating.merge_late_requests(spark, dataset.folder), expected)


def test_incremental_merge_is_idempotent_and_matches_full_allocation(
    spark, awkward, tmp_path
):
    workbooks_df = read_table(spark, awkward.folder, "pnr_workbooks")
    late_requests_df = clean_bookings(
        extract_workbook_requests(parse_workbooks(workbooks_df))
    )
    allocation = StoredAllocation(spark, str(tmp_path), STANDARD_LAYOUT)
    allocation.start(inputs.bookings(spark, awkward.folder))
    allocation.merge(late_requests_df.filter("file_name = 'plain.xml'"))
    allocation.merge(late_requests_df)
    assert allocation.merge(late_requests_df).isEmpty()

    queue = build_combined_queue(awkward)
    expected = [
        request | {"class": cabin, "seat_num": label}
        for request, seats in zip(queue, brute_force.allocate(queue))
        for cabin, label in seats
    ]
    assert_rows(allocation.seats(), expected)
