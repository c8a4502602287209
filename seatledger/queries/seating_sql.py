"""DuckDB reference SQL for the seating queries."""

from seatledger.queries.bookings_sql import WITH_BOOKINGS, build_seat_ctes
from seatledger.queries.seating import FOUR_CABIN_LAYOUT

SEAT_COLUMNS = "source, dest, travel_date, seat_num, class, row_ord"

_IS_SOLD = """
    EXISTS (
        SELECT 1 FROM reservations r JOIN flights stored USING (flight_id)
        WHERE r.seat_num = label AND stored.source = f.source AND stored.destination = f.dest
            AND stored.travel_date = f.travel_date
    )"""

SEATS_GRANTED = f"""{WITH_BOOKINGS}
    SELECT row_ord, source, dest, travel_date, npass, row_number() OVER line AS queue_place,
        (least(sum(greatest(npass, 0)) OVER line, 300)
            - least(sum(greatest(npass, 0)) OVER line - greatest(npass, 0), 300))::INT AS granted
    FROM bookings
    WINDOW line AS (PARTITION BY source, dest, travel_date ORDER BY booking_time, row_ord)
"""

ALLOCATE_SEATS = f"{build_seat_ctes()} SELECT {SEAT_COLUMNS}, unit FROM seats"

ALLOCATE_OTHER_LAYOUT = (
    f"{build_seat_ctes(FOUR_CABIN_LAYOUT)} SELECT {SEAT_COLUMNS} FROM seats"
)

ALLOCATE_ON_STORED_SEATS = (
    f"{build_seat_ctes(is_taken=_IS_SOLD)} SELECT {SEAT_COLUMNS} FROM seats"
)

CLASS_OVERFLOW = f"""{build_seat_ctes()}
    SELECT row_ord, wanted_class, class AS assigned_class, count(*)::INT AS seats,
        arg_min(seat_num, seat_num[2:]::INT) AS first_seat,
        arg_max(seat_num, seat_num[2:]::INT) AS last_seat,
        count(*) OVER (PARTITION BY row_ord) > 1 AS is_split
    FROM seats GROUP BY row_ord, wanted_class, class
    QUALIFY class != wanted_class
"""

CABIN_FILL_POINTS = f"""{build_seat_ctes()}
    SELECT source, dest, travel_date, class, arg_max(row_ord, unit) AS row_ord,
        arg_max(booking_time, unit) AS booking_time, max(unit) AS seats_sold_then,
        row_number() OVER (PARTITION BY source, dest, travel_date ORDER BY max(unit))::INT
            AS fill_order,
        count_if(class != wanted_class)::INT AS spilled_in
    FROM seats GROUP BY source, dest, travel_date, class HAVING bool_or(is_last)
"""

UNMET_DEMAND_BY_ROUTE = f"""{build_seat_ctes()},
    served AS (
        SELECT b.*, coalesce(got, 0) AS got, coalesce(moved, 0) AS moved,
            sum(got) OVER (PARTITION BY source, dest, travel_date) AS flight_sold
        FROM bookings b LEFT JOIN (
            SELECT row_ord, count(*) AS got, count_if(class != wanted_class) AS moved
            FROM seats GROUP BY row_ord
        ) USING (row_ord)
    )
    SELECT source, dest, count(DISTINCT travel_date) AS flights,
        count(DISTINCT travel_date) FILTER (flight_sold = 300) AS sold_out_flights,
        count(*) AS bookings, sum(greatest(npass, 0))::BIGINT AS seats_requested,
        sum(got)::BIGINT AS seats_granted, sum(moved)::BIGINT AS seats_moved,
        count(*) FILTER (got > 0 AND got < npass) AS partly_seated,
        count(*) FILTER (got = 0 AND npass > 0) AS turned_away
    FROM served GROUP BY source, dest
"""

WAITLIST_ROLLOVER = f"""{WITH_BOOKINGS},
    legs AS MATERIALIZED (
        SELECT source, dest, travel_date, sum(greatest(npass, 0))::BIGINT AS demand,
            row_number() OVER (PARTITION BY source, dest ORDER BY travel_date) AS nth
        FROM bookings GROUP BY source, dest, travel_date
    ),
    rolled AS (
        SELECT *, 0::BIGINT AS carried_in FROM legs WHERE nth = 1
        UNION ALL
        SELECT l.*, greatest(r.carried_in + r.demand - 300, 0)
        FROM rolled r JOIN legs l ON l.source = r.source AND l.dest = r.dest AND l.nth = r.nth + 1
    )
    SELECT * EXCLUDE (nth), least(carried_in + demand, 300) AS seated,
        carried_in + demand - seated AS carried_out
    FROM rolled
"""
