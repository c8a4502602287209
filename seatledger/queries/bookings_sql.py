"""DuckDB reference SQL for the booking queries."""

from seatledger.cabins import STANDARD_LAYOUT, Layout

_VALIDATED_REQUESTS_CTE = r"""
    judged AS (
        SELECT *, CASE
            WHEN firstname IS NULL OR lastname IS NULL OR address IS NULL OR age IS NULL
                OR source IS NULL OR dest IS NULL OR travel_date IS NULL OR class IS NULL
                OR booking_time IS NULL OR npass IS NULL THEN 'missing_value'
            WHEN NOT regexp_full_match(booking_time, '\d\d?:\d\d?:\d\d?')
                OR try_cast(split_part(booking_time, ':', 1) AS INT) > 23
                OR try_cast(split_part(booking_time, ':', 2) AS INT) > 59
                OR try_cast(split_part(booking_time, ':', 3) AS INT) > 59 THEN 'bad_booking_time'
            WHEN NOT regexp_full_match(
                    travel_date, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3])(:[0-5]\d){2}(\.000)?)?')
                OR travel_date LIKE '0000%'
                OR try_cast(travel_date AS TIMESTAMP) IS NULL THEN 'bad_travel_date'
            WHEN NOT regexp_full_match(npass, ' *[-+]?\d{1,9} *') THEN 'bad_npass'
            WHEN NOT regexp_full_match(age, ' *[-+]?\d{1,9} *') THEN 'bad_age'
            WHEN try_cast(npass AS BIGINT) = 0 THEN 'zero_npass'
        END AS reason
        FROM booking_requests
    )"""

WITH_BOOKINGS = f"""
    WITH RECURSIVE {_VALIDATED_REQUESTS_CTE},
    bookings AS MATERIALIZED (
        SELECT row_ord, firstname, lastname, address, try_cast(age AS INT) AS age, source, dest,
            try_cast(travel_date AS TIMESTAMP) AS travel_date, class,
            array_to_string([lpad(part, 2, '0') FOR part IN split(booking_time, ':')], ':')
                AS booking_time,
            try_cast(npass AS BIGINT) AS npass
        FROM judged WHERE reason IS NULL
    )"""


def build_seat_ctes(
    layout: Layout = STANDARD_LAYOUT,
    priority: str = "booking_time, row_ord",
    is_taken: str = "false",
) -> str:
    """Build CTEs, ending in ``seats``, that allocate each flight's seats one at a time by priority.

    ``is_taken`` is a SQL predicate on flight ``f`` and seat ``label`` matching already sold seats.
    """
    cabin_numbers = range(1, len(layout.cabins) + 1)
    cabin_values = ", ".join(
        f"({n}, '{c.name}', '{c.prefix}', {c.seats})"
        for n, c in zip(cabin_numbers, layout.cabins)
    )
    cabin_cases = " ".join(
        [
            f"WHEN u.wanted = {n} AND w.used_{n} < w.room_{n} THEN {n}"
            for n in cabin_numbers
        ]
        + [f"WHEN w.used_{n} < w.room_{n} THEN {n}" for n in cabin_numbers]
    )
    initial_counters = ", ".join(
        f"0 AS used_{n}, count_if(cabin = {n}) AS room_{n}" for n in cabin_numbers
    )
    updated_counters = ", ".join(
        f"w.used_{n} + (chosen = {n})::INT, w.room_{n}" for n in cabin_numbers
    )
    return f"""{WITH_BOOKINGS},
    cabins(cabin, name, prefix, size) AS (VALUES {cabin_values}),
    queue AS MATERIALIZED (
        SELECT b.*, dense_rank() OVER (ORDER BY source, dest, travel_date) AS flight,
            coalesce(cabin, {layout.names.index(layout.default) + 1}) AS wanted,
            sum(npass) OVER (PARTITION BY source, dest, travel_date ORDER BY {priority})::BIGINT
                AS asked
        FROM bookings b LEFT JOIN cabins ON class = name WHERE npass > 0
    ),
    free AS MATERIALIZED (
        SELECT flight, cabin, label,
            row_number() OVER (PARTITION BY flight, cabin ORDER BY number) AS nth
        FROM (SELECT DISTINCT flight, source, dest, travel_date FROM queue) f,
            (SELECT cabin, unnest(range(1, size + 1)) AS number, prefix || number AS label
             FROM cabins)
        WHERE NOT ({is_taken})
    ),
    units AS MATERIALIZED (
        SELECT flight, row_ord, wanted,
            unnest(range(asked - npass + 1, least(asked, {layout.capacity}) + 1))::INT AS unit
        FROM queue
    ),
    walk AS (
        SELECT flight, 0 AS unit, NULL::BIGINT AS row_ord, 0 AS cabin, {initial_counters}
        FROM free GROUP BY flight
        UNION ALL
        SELECT w.flight, u.unit, u.row_ord, CASE {cabin_cases} END AS chosen, {updated_counters}
        FROM walk w JOIN units u ON u.flight = w.flight AND u.unit = w.unit + 1
        WHERE chosen IS NOT NULL
    ),
    seats AS MATERIALIZED (
        SELECT source, dest, travel_date, label AS seat_num, given.name AS class, w.row_ord, unit,
            asked_for.name AS wanted_class, booking_time, nth = given.size AS is_last
        FROM walk w
        JOIN queue USING (row_ord)
        JOIN free ON free.flight = w.flight AND free.cabin = w.cabin
            AND nth = [{", ".join(f"used_{n}" for n in cabin_numbers)}][w.cabin]
        JOIN cabins given ON given.cabin = w.cabin
        JOIN cabins asked_for ON asked_for.cabin = wanted
    )"""


_PASSENGERS_CTE = """
    numbered AS (
        SELECT row_number() OVER (ORDER BY travel_date, booking_time, row_ord) - 1 AS passenger_id,
            *
        FROM bookings
    ),
    passengers AS (
        SELECT * EXCLUDE (first_seen), 'F' || dense_rank() OVER (ORDER BY first_seen) AS flight_id
        FROM (
            SELECT *, min(passenger_id) OVER (PARTITION BY source, dest, travel_date) AS first_seen
            FROM numbered
        )
    )"""

WITH_SOLD_SEATS = f"""{build_seat_ctes()}, {_PASSENGERS_CTE},
    sold AS (
        SELECT row_number() OVER (ORDER BY flight_id[2:]::BIGINT, unit) - 1 AS res_id,
            flight_id, passenger_id, s.class, s.travel_date, seat_num
        FROM seats s JOIN passengers USING (row_ord)
    )"""

CLEAN_BOOKINGS = f"{WITH_BOOKINGS} SELECT * FROM bookings"

REJECTED_REQUESTS = (
    f"WITH {_VALIDATED_REQUESTS_CTE} SELECT * FROM judged WHERE reason IS NOT NULL"
)

DEDUPE_KEEP_FIRST = """
    SELECT *, count(*) OVER same AS copies
    FROM booking_requests
    WINDOW same AS (PARTITION BY firstname, lastname, address, source, dest, travel_date)
    QUALIFY row_ord = min(row_ord) OVER same
"""

PASSENGER_TABLE = (
    f"{WITH_BOOKINGS}, {_PASSENGERS_CTE} SELECT * EXCLUDE (row_ord) FROM passengers"
)

FLIGHTS_TABLE = f"""{WITH_BOOKINGS}, {_PASSENGERS_CTE}
    SELECT DISTINCT flight_id, source, dest AS destination, travel_date FROM passengers
"""

CLASS_CAPACITY_TABLE = f"""{WITH_BOOKINGS}
    SELECT DISTINCT class AS class_type,
        CASE class WHEN 'first' THEN 50 WHEN 'business' THEN 100 WHEN 'economy' THEN 150 END
            AS max_seats
    FROM bookings
"""

RESERVATIONS_TABLE = f"{WITH_SOLD_SEATS} SELECT * FROM sold"
