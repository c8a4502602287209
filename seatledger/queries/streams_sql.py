"""DuckDB reference SQL for the final state of the streaming jobs' output tables."""

from seatledger.queries.bookings_sql import WITH_BOOKINGS, build_seat_ctes
from seatledger.queries.normalization_sql import WITH_DECOMPOSED
from seatledger.queries.reports_sql import FLIGHT_LOADS_CTE
from seatledger.queries.seating_sql import SEAT_COLUMNS

ROUTE_DEMAND = f"""{WITH_BOOKINGS}
    SELECT source, dest, travel_date::DATE AS travel_day, count(*) AS bookings,
        sum(greatest(npass, 0))::BIGINT AS seats_requested
    FROM bookings GROUP BY ALL
"""

SEATS_BY_ARRIVAL = (
    f"{build_seat_ctes(priority='row_ord')} SELECT {SEAT_COLUMNS} FROM seats"
)

SEAT_BOARD = (
    f"WITH {FLIGHT_LOADS_CTE} SELECT *, seats_available <= 0 AS sold_out FROM loads"
)

CHECK_IN_COUNTS = """
    SELECT source AS airport, date_trunc('hour', check_in_date) AS hour_start,
        count(*) AS check_ins, count(*) FILTER (check_in_date > c.travel_date) AS after_departure
    FROM check_in c LEFT JOIN flights USING (flight_id)
    WHERE check_in_date IS NOT NULL GROUP BY ALL
"""

CHECK_IN_MATCHES = """
    SELECT res_id, check_in_id, flight_id, seat_num, lead // 1000000 AS lead_seconds FROM (
        SELECT *, epoch_us(r.travel_date) - epoch_us(check_in_date) AS lead
        FROM reservations r JOIN check_in USING (flight_id, passenger_id, seat_num)
    )
    WHERE lead BETWEEN 0 AND 86399000000
"""

PASSENGERS_WITH_CONFLICTS = f"""{WITH_DECOMPOSED}
    SELECT * FROM Passengers JOIN (
        SELECT passenger_id, count(*) AS n_lines,
            count(DISTINCT row(firstname, lastname, address, age, class, booking_time, npass)) > 1
                AS has_conflict
        FROM wide_seats GROUP BY passenger_id
    ) USING (passenger_id)
"""
