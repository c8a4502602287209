"""Pure-Python reference implementations of the Spark jobs, for results SQL cannot express."""

import csv
import io
import re
from collections import defaultdict
from datetime import datetime
from itertools import combinations
from xml.etree import ElementTree

from seatledger.cabins import STANDARD_LAYOUT
from seatledger.relations import group_by_determinant
from seatledger.schemas import (
    BIGINT,
    FLIGHT_KEY,
    INT,
    NORMALIZED_NAMES,
    REQUEST_HEADER,
    TIMESTAMP,
    WIDE,
    WIDE_RELATION,
)


def values_of(row, columns):
    return tuple(row[column] for column in columns)


def parse_sheet_rows(content):
    """Parse workbook rows into lists of values, or return None if the XML is malformed."""
    try:
        root = ElementTree.fromstring(content.encode())
    except ElementTree.ParseError:
        return None
    rows = []
    for row in root.iterfind(".//{*}Row"):
        values = {}
        for cell in row.iterfind("{*}Cell"):
            indices = [
                int(v) for k, v in cell.items() if k.endswith("Index") and v.isdigit()
            ]
            values[max([max(values, default=0) + 1, *indices])] = (
                cell.findtext("{*}Data") or None
            )
        rows.append([values.get(index + 1) for index in range(max(values, default=0))])
    return rows


def get_workbook_status(rows):
    if rows is None:
        return "malformed"
    valid = rows and sorted(map(str, rows[0])) == sorted(REQUEST_HEADER.values())
    return "ok" if valid else "bad_header"


def workbook_requests(files):
    column_by_title = {title: column for column, title in REQUEST_HEADER.items()}
    return [
        {"file_name": file["file_name"], "row_no": row_no}
        | {column_by_title[title]: value for title, value in zip(rows[0], row)}
        for file in files
        if get_workbook_status(rows := parse_sheet_rows(file["content"])) == "ok"
        for row_no, row in enumerate(rows)
        if row_no > 0 and len(row) == 10
    ]


def _parse_timestamp(text, pattern):
    try:
        return (
            datetime.fromisoformat(text)
            if re.fullmatch(pattern, text, re.ASCII)
            else None
        )
    except ValueError:
        return None


def clean_requests(requests):
    bookings = []
    for request in requests:
        if None in request.values():
            continue
        time_match = re.fullmatch(
            r"(\d\d?):(\d\d?):(\d\d?)", request["booking_time"], re.ASCII
        )
        parts = [int(part) for part in time_match.groups()] if time_match else [99]
        date = _parse_timestamp(
            request["travel_date"], r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.000)?)?"
        )
        numbers = {
            column: int(request[column])
            for column in ("age", "npass")
            if re.fullmatch(r"[-+]?[0-9]{1,9}", request[column].strip(" "))
        }
        if (
            parts[0] < 24
            and max(parts) < 60
            and date
            and len(numbers) == 2
            and numbers["npass"]
        ):
            time = ":".join(f"{part:02}" for part in parts)
            bookings.append(
                {**request, **numbers, "travel_date": date, "booking_time": time}
            )
    return bookings


def allocate(queue, layout=STANDARD_LAYOUT, taken=()):
    """Allocate seats to bookings in priority order, returning a (cabin, label) list for each.

    ``taken`` holds the (flight key, seat label) pairs that are already sold.
    """
    available = defaultdict(
        lambda: {cabin.name: cabin.labels[::-1] for cabin in layout.cabins}
    )
    allocations = []
    for booking in queue:
        cabins = available[values_of(booking, FLIGHT_KEY)]
        seats = []
        for cabin in (
            booking["class"] if booking["class"] in cabins else layout.default,
            *cabins,
        ):
            while cabins[cabin] and len(seats) < booking["npass"]:
                label = cabins[cabin].pop()
                if (values_of(booking, FLIGHT_KEY), label) not in taken:
                    seats.append((cabin, label))
        allocations.append(seats)
    return allocations


def build_wide_export(bookings):
    """Build the wide export rows for workbook bookings, omitting check-in times."""
    sort_columns = ("travel_date", "booking_time", "file_name", "row_no")
    queue = sorted(bookings, key=lambda booking: values_of(booking, sort_columns))
    by_flight = defaultdict(list)
    for index, (booking, seats) in enumerate(zip(queue, allocate(queue))):
        by_flight[values_of(booking, FLIGHT_KEY)].append(
            ({**booking, "passenger_id": index}, seats)
        )
    rows, seats_sold = [], 0
    for index, allocations in enumerate(by_flight.values(), start=1):
        for booking, seats in allocations:
            for cabin, label in seats or [(None, None)]:
                ids = dict.fromkeys(
                    ["res_id", "check_in_id"], seats_sold if label else None
                )
                seat = {"flight_id": f"F{index}", "class": cabin, "seat_num": label}
                rows.append(booking | ids | seat)
                seats_sold += bool(label)
    return rows


def parse_csv_records(files):
    """Return every non-header record as (file_name, record_no, fields), in file order."""
    return [
        (file["file_name"], index, fields)
        for file in sorted(files, key=lambda file: file["file_name"])
        for index, fields in enumerate(
            filter(None, csv.reader(io.StringIO(file["content"], "")))
        )
        if index > 0
    ]


def export_timestamp(text):
    return _parse_timestamp(text, r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?")


def _parse_export_value(column, text):
    data_type = WIDE.types[column]
    if data_type in (BIGINT, INT):
        bound = 2**63 if data_type == BIGINT else 2**31
        number = (
            int(text.split(".")[0]) if re.fullmatch(r"-?[0-9]+(\.0)?", text) else bound
        )
        return number if -bound <= number < bound else None
    if data_type == TIMESTAMP:
        return export_timestamp(text)
    if not text:
        return None
    return text.removeprefix("0 days ") if column == "booking_time" else text


def parse_export_rows(files):
    return [
        {"file_name": file_name, "record_no": record_no}
        | {
            column: _parse_export_value(column, text)
            for column, text in zip(WIDE.columns, fields)
        }
        for file_name, record_no, fields in parse_csv_records(files)
        if len(fields) == 16
    ]


def inferred_type(values):
    type_checks = {
        "empty": lambda text: False,
        "integer": re.compile(r"-?[0-9]{1,18}").fullmatch,
        "float": re.compile(r"-?[0-9]{1,18}(\.[0-9]+)?").fullmatch,
        "timestamp": export_timestamp,
    }
    non_empty = [text for text in values if text]
    return next(
        (name for name, check in type_checks.items() if all(map(check, non_empty))),
        "text",
    )


def decompose(rows):
    """Decompose wide rows, given in file order, into five tables and return their union."""
    records = {}
    for row in rows:
        for lhs, dependents in group_by_determinant(WIDE_RELATION.dependencies).items():
            if row[lhs[0]] is not None:
                record = {column: row[column] for column in (*lhs, *dependents)}
                records.setdefault((NORMALIZED_NAMES[lhs], row[lhs[0]]), record)
        link = {column: row[column] for column in WIDE_RELATION.key}
        records["links", tuple(link.values())] = link
    null_row = dict.fromkeys(WIDE.columns)
    return [
        {"table_name": table, **null_row, **record}
        for (table, _), record in records.items()
    ]


def count_distinct(rows, columns):
    return len({values_of(row, columns) for row in rows})


def determines(rows, lhs, rhs):
    seen = {}
    return all(
        seen.setdefault(values_of(row, lhs), row[rhs]) == row[rhs] for row in rows
    )


def subsets(columns, max_size):
    return [
        subset
        for size in range(1, max_size + 1)
        for subset in combinations(columns, size)
    ]


def minimal_dependencies(rows, columns, max_size):
    dependencies = []
    for lhs in subsets(columns, max_size):
        implied = {
            rhs for known_lhs, rhs in dependencies if set(known_lhs) < set(lhs)
        } | set(lhs)
        dependencies += [
            (lhs, c) for c in columns if c not in implied and determines(rows, lhs, c)
        ]
    return dependencies


def minimal_keys(rows, columns):
    keys = []
    for subset in subsets(columns, len(columns)):
        if not any(set(key) < set(subset) for key in keys):
            if count_distinct(rows, subset) == len(rows):
                keys.append(subset)
    return keys


def natural_join(tables):
    """Join lists of dicts on their shared columns using null-safe equality."""
    rows, *pending = sorted(tables, key=len, reverse=True)
    while pending:
        table = max(
            pending,
            key=lambda t: count_distinct(t, t[0].keys() & rows[0].keys()) / len(t),
        )
        pending.remove(table)
        join_keys, rows_by_key = sorted(table[0].keys() & rows[0].keys()), defaultdict(
            list
        )
        for row in table:
            rows_by_key[values_of(row, join_keys)].append(row)
        rows = [
            row | match
            for row in rows
            for match in rows_by_key[values_of(row, join_keys)]
        ]
    return rows


def area_under_roc(scores_and_labels):
    """Compute ROC AUC from (score, label) pairs, giving ties half credit."""
    counts_by_score = defaultdict(lambda: [0, 0])
    for score, label in scores_and_labels:
        counts_by_score[score][label] += 1
    concordant_pairs = negatives = positives = 0
    for _, (neg_count, pos_count) in sorted(counts_by_score.items()):
        concordant_pairs += pos_count * (negatives + neg_count / 2)
        negatives = negatives + neg_count
        positives = positives + pos_count
    return concordant_pairs / (negatives * positives)
