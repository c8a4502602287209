"""Tests for the database append, repair and publish jobs, and for traveller entity resolution."""

import re
import unicodedata
from collections import Counter
from itertools import count

import pytest

from seatledger import STANDARD_LAYOUT
from seatledger.operators.majorities import repair_dependencies
from seatledger.plans.repair_database import repair_database
from seatledger.plans.travellers import MATCH_COLUMNS, build_traveller_tables
from seatledger.relations import Dependency
from seatledger.schemas import FLIGHT_KEY, RESERVATIONS, SOLD_SEAT_KEY
from seatledger.sources.dataset import STORED_DEFINITIONS
from tests import brute_force
from tests.brute_force import values_of
from tests.helpers import assert_rows, collect_records, find_connected_components

CABIN_BY_SEAT = {
    label: cabin.name for cabin in STANDARD_LAYOUT.cabins for label in cabin.labels
}
FLIGHTS_BY_ID = (
    "SELECT *, destination AS dest FROM flights ORDER BY length(flight_id), flight_id"
)


def expected_additions(dataset):
    stored = [row for name in STORED_DEFINITIONS for row in dataset.rows(name)]

    def make_id_sequence(*columns):
        return count(
            max(r[c] for r in stored for c in columns if r.get(c) is not None) + 1
        )

    id_matches = (
        re.fullmatch("F([0-9]{1,18})", row["flight_id"] or "") for row in stored
    )
    flight_numbers = count(max(int(match[1]) for match in id_matches if match) + 1)
    passenger_ids = make_id_sequence("passenger_id")
    res_ids = make_id_sequence("res_id", "check_in_id")
    key_by_id = {
        flight["flight_id"]: values_of(flight, FLIGHT_KEY)
        for flight in dataset.sql(FLIGHTS_BY_ID)
    }
    id_by_key = {key: flight_id for flight_id, key in reversed(key_by_id.items())}
    occupied = {
        (key_by_id.get(r["flight_id"]), r["seat_num"])
        for r in dataset.rows("reservations")
    }

    bookings = brute_force.clean_requests(
        brute_force.workbook_requests(dataset.rows("pnr_workbooks"))
    )
    bookings.sort(
        key=lambda b: values_of(
            b, ("travel_date", "booking_time", "file_name", "row_no")
        )
    )
    for booking, seats in zip(bookings, brute_force.allocate(bookings, taken=occupied)):
        if (key := values_of(booking, FLIGHT_KEY)) not in id_by_key:
            id_by_key[key] = f"F{next(flight_numbers)}"
        booking |= {"passenger_id": next(passenger_ids), "flight_id": id_by_key[key]}
        for cabin, label in seats or [(None, None)]:
            yield booking | {
                "res_id": label and next(res_ids),
                "class": cabin,
                "seat_num": label,
            }


def expected_outcomes(dataset):
    canonical_by_key, flights = {}, {}
    for flight in dataset.sql(FLIGHTS_BY_ID):
        key = values_of(flight, FLIGHT_KEY)
        flights[flight["flight_id"]] = (
            flight if None in key else canonical_by_key.setdefault(key, flight)
        )
    passenger_ids = {row["passenger_id"] for row in dataset.rows("passenger")}
    seats = dataset.sql("FROM reservations ORDER BY res_id")
    check_ins = dataset.rows("check_in")
    for row in seats + check_ins:
        row["flight_id"] = flights.get(row["flight_id"], row)["flight_id"]
        row["had"] = values_of(row, SOLD_SEAT_KEY)

    occupied, to_reseat = set(), []
    for seat in seats:
        seat |= {"source": seat["flight_id"], "dest": None, "travel_date": None}
        seat_key = (values_of(seat, FLIGHT_KEY), seat["seat_num"])
        if seat["flight_id"] not in flights:
            seat["outcome"] = "no_flight"
        elif seat["passenger_id"] not in passenger_ids:
            seat["outcome"] = "no_booking"
        elif seat["seat_num"] in CABIN_BY_SEAT and seat_key not in occupied:
            seat["outcome"] = "kept"
            occupied.add(seat_key)
        else:
            seat["npass"] = 1
            to_reseat.append(seat)
    for seat, allocated in zip(
        to_reseat, brute_force.allocate(to_reseat, taken=occupied)
    ):
        seat |= {
            "outcome": "reseated" if allocated else "no_seat",
            "seat_num": allocated and allocated[0][1],
        }

    check_in_counts = Counter(
        check_in["had"] for check_in in check_ins if None not in check_in["had"]
    )
    for seat in seats:
        if seat["outcome"] in ("kept", "reseated"):
            seat |= {
                "class": CABIN_BY_SEAT[seat["seat_num"]],
                "check_ins": check_in_counts.pop(seat["had"], 0),
            }
            seat["travel_date"] = flights[seat["flight_id"]]["travel_date"]
        else:
            seat |= dict.fromkeys(RESERVATIONS.columns[1:]) | {"check_ins": 0}
    return seats


def test_repair_reconciles_row_counts_and_is_idempotent(spark, awkward, tmp_path):
    repaired = repair_database(spark, awkward.folder, str(tmp_path / "once"))
    expected = expected_outcomes(awkward)
    assert_rows(repaired.outcomes.read(), expected)
    tables = {
        name: collect_records(df) for name, df in repaired.tables.read_all().items()
    }
    assert len(tables["check_in"]) == sum(seat["check_ins"] for seat in expected)
    quarantine_tables = {
        "flights": repaired.merged_flights,
        "reservations": repaired.lost_reservations,
        "check_in": repaired.lost_check_ins,
    }
    for name, table in quarantine_tables.items():
        assert len(tables[name]) + table.read().count() == len(awkward.rows(name))

    rerun = repair_database(spark, str(tmp_path / "once"), str(tmp_path / "twice"))
    for name, rows in tables.items():
        assert_rows(rerun.tables.read(name), rows)


def test_travellers_are_resolved_by_transitive_match_on_three_fields(
    spark, awkward, tmp_path
):
    # Synthetic personal data.
    people = [
        ("Zoë", "ΟΔΟΣ", "1 Elm St", "30"),
        (" ZOË", "οδος", "1\tElm\r\n st ", None),
        ("zoë", "οδος", "2 Oak St", "30"),
        ("Zed", "οδος", "2 Oak St", "30"),
        *[("Zed", "οδος", " ", None)] * 2,
        ("Zed", "οδος", "", "31"),
        *(
            values_of(request, MATCH_COLUMNS)
            for request in awkward.rows("booking_requests")[:300]
        ),
    ]
    normalized = [
        [
            re.findall(r"[^ \t\r\n]+", unicodedata.normalize("NFC", (v or "").lower()))
            for v in fields
        ]
        for fields in people
    ]
    roots = find_connected_components(
        (i, j)
        for i, left in enumerate(normalized)
        for j, right in enumerate(normalized)
        if i == j or sum(a == b != [] for a, b in zip(left, right)) >= 3
    )
    assert [roots[n] for n in range(7)] == [0, 0, 0, 0, 4, 5, 6]
    component_sizes = Counter(roots.values())
    expected = [
        dict(
            zip(MATCH_COLUMNS, fields),
            row_ord=n,
            traveller_id=roots[n],
            requests=component_sizes[roots[n]],
        )
        for n, fields in enumerate(people)
    ]
    requests = spark.createDataFrame(expected).select("row_ord", *MATCH_COLUMNS)
    tables = build_traveller_tables(requests, str(tmp_path))
    assert_rows(tables.requests.read(), expected)
    assert_rows(
        tables.travellers.read(),
        [row for row in expected if row["row_ord"] in component_sizes],
    )


def test_majority_repair_reports_changes_and_breaks_ties_by_line(spark):
    rows = [(1, "a", "y"), (2, "a", "x"), (3, "a", None)]
    rows += [(4, None, "p"), (5, None, "q"), (6, "b", None)]
    df = spark.createDataFrame(rows, "line long, id string, `full.name` string")
    repair = repair_dependencies(df, [Dependency(("id",), "full.name")], "line")
    assert sorted(repair.changed_cells.collect()) == [
        (2, "full.name", "x", "y"),
        (3, "full.name", None, "y"),
    ]
    assert [row[2:] for row in sorted(repair.rows.collect())] == [
        *[("y", 0), ("y", 1), ("y", 1)],
        *[("p", 0), ("q", 0), (None, 0)],
    ]
