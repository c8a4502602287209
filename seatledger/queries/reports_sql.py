"""DuckDB reference SQL for the report queries."""

FLIGHT_LOADS_CTE = """
    loads AS (
        SELECT f.*, count(seat_num) AS seats_sold, 300 - count(seat_num) AS seats_available
        FROM flights f LEFT JOIN reservations USING (flight_id) GROUP BY ALL
    )"""

_CABINS_CTE = """
    cabins(class, prefix, size) AS (
        VALUES ('first', 'F', 50), ('business', 'B', 100), ('economy', 'E', 150)
    )"""

ROUTE_DATE_FILTER = """
    SELECT * FROM passenger
    WHERE (source, dest) IS NOT DISTINCT FROM ('EWR', 'LAX')
        AND travel_date >= TIMESTAMP '2100-01-01' AND travel_date <= TIMESTAMP '2100-01-07'
"""

FLIGHT_SCHEDULE = (
    f"SELECT DISTINCT flight_id, source, dest, travel_date FROM ({ROUTE_DATE_FILTER})"
)

WEEKLY_TOP_ROUTES = """
    SELECT week_start,
        row_number() OVER (
            PARTITION BY week_start ORDER BY count(*) DESC, source NULLS FIRST, dest NULLS FIRST
        )::INT AS place,
        source, dest, count(*) AS total_requests,
        count(*) / sum(count(*)) OVER (PARTITION BY week_start) AS share
    FROM (
        SELECT *, time_bucket(INTERVAL 7 DAY, travel_date::DATE, DATE '2100-01-01') AS week_start
        FROM passenger WHERE travel_date IS NOT NULL
    )
    GROUP BY week_start, source, dest QUALIFY place <= 3
"""

TOP_ROUTES = f"""
    SELECT place, source, dest, total_requests
    FROM ({WEEKLY_TOP_ROUTES}) WHERE week_start = DATE '2100-01-01'
"""

SEAT_AVAILABILITY = f"""WITH {FLIGHT_LOADS_CTE}
    SELECT row_number() OVER (ORDER BY travel_date NULLS FIRST, flight_id)::INT AS place,
        flight_id, seats_available
    FROM loads WHERE source = 'EWR' AND destination = 'LAX' QUALIFY place <= 100
"""

NEXT_AVAILABLE_FLIGHT = f"""WITH {FLIGHT_LOADS_CTE}
    SELECT flight_id, travel_date, seats_available FROM loads
    WHERE source = 'EWR' AND destination = 'LAX' AND travel_date IS NOT NULL AND seats_available > 0
    ORDER BY travel_date, flight_id LIMIT 1
"""

NEXT_AVAILABLE_BY_CABIN = f"""WITH {_CABINS_CTE},
    offers AS (
        SELECT f.*, c.class, size - (
            SELECT count(seat_num) FROM reservations r
            WHERE r.flight_id = f.flight_id AND r.class = c.class
        ) AS seats_available
        FROM flights f, cabins c
        WHERE source IS NOT NULL AND destination IS NOT NULL AND travel_date >= '2100-01-01'
    )
    SELECT source, destination, class, flight_id, travel_date, seats_available
    FROM (SELECT DISTINCT source, destination, class FROM offers) LEFT JOIN (
        SELECT DISTINCT ON (source, destination, class) * FROM offers
        WHERE seats_available > 0 ORDER BY travel_date, flight_id
    ) USING (source, destination, class)
"""

FLIGHT_OCCUPANCY = """
    SELECT flight_id, round(count(seat_num) / 300, 4) AS percent_full FROM reservations GROUP BY ALL
"""

ROUTE_AVG_OCCUPANCY = f"""WITH {FLIGHT_LOADS_CTE}
    SELECT source, destination, count(*) AS flights, sum(seats_sold)::BIGINT AS seats_sold,
        sum(seats_sold) / (300 * count(*)) AS avg_occupancy
    FROM loads GROUP BY source, destination
"""

NO_SHOW_RATES = """
    SELECT source, destination, class, count(*) AS seats_sold, count(*) - count(came) AS no_shows,
        (count(*) - count(came)) / count(*) AS no_show_rate
    FROM reservations
    JOIN flights USING (flight_id)
    LEFT JOIN (SELECT DISTINCT flight_id, passenger_id, seat_num, true AS came FROM check_in)
        USING (flight_id, passenger_id, seat_num)
    WHERE passenger_id IS NOT NULL AND seat_num IS NOT NULL
    GROUP BY source, destination, class
"""

SEAT_INVENTORY = f"""WITH {_CABINS_CTE},
    labels AS (SELECT class, prefix || unnest(range(1, size + 1)) AS seat_num FROM cabins)
    SELECT flight_id, seat.class, seat_num, count(res_id) AS times_sold
    FROM (SELECT flight_id, labels.* FROM flights, labels) seat
    LEFT JOIN reservations USING (flight_id, seat_num)
    GROUP BY ALL
"""

REBOOKING_OPTIONS = f"""WITH {FLIGHT_LOADS_CTE},
    short AS (
        SELECT *, npass - (
            SELECT count(seat_num) FROM reservations r WHERE r.passenger_id = p.passenger_id
        ) AS seats_missing
        FROM passenger p
    )
    SELECT DISTINCT ON (passenger_id) passenger_id, seats_missing, l.flight_id AS offer_flight_id,
        l.travel_date AS offer_travel_date, seats_available
    FROM short s LEFT JOIN loads l ON l.source = s.source AND l.destination = s.dest
        AND l.travel_date > s.travel_date AND seats_available >= seats_missing
    WHERE seats_missing > 0
    ORDER BY l.travel_date, l.flight_id
"""

ROUTE_REACHABILITY = """
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT DISTINCT source, destination FROM flights WHERE destination != 'EWR'
    ),
    chains AS (
        SELECT destination AS airport, 1 AS legs, source AS via FROM links WHERE source = 'EWR'
        UNION
        SELECT destination, legs + 1, source FROM chains JOIN links ON source = airport
        WHERE legs < (SELECT count(DISTINCT destination) FROM links)
    )
    SELECT DISTINCT ON (airport) * FROM chains ORDER BY legs, via
"""

EARLIEST_CONNECTION = f"""WITH RECURSIVE {FLIGHT_LOADS_CTE},
    usable AS MATERIALIZED (SELECT * FROM loads WHERE seats_available > 0),
    journeys AS (
        SELECT destination AS airport, travel_date AS reached_at, flight_id AS last_flight_id
        FROM usable WHERE source = 'EWR' AND travel_date >= '2100-01-01'
        UNION
        SELECT destination, travel_date, flight_id
        FROM journeys JOIN usable ON source = airport AND travel_date > reached_at
    )
    SELECT DISTINCT ON (airport) * FROM journeys WHERE airport != 'EWR'
    ORDER BY reached_at, last_flight_id
"""

BOOKING_SEAT_JOIN = """
    SELECT passenger_id, flight_id, travel_date, npass, p.class AS requested_class, res_id,
        r.class AS assigned_class, seat_num
    FROM passenger p LEFT JOIN reservations r USING (passenger_id, flight_id, travel_date)
"""

WIDE_SEAT_JOIN = """
    SELECT p.* REPLACE (c.class AS class), res_id, r.seat_num, check_in_id, check_in_date
    FROM passenger p
    LEFT JOIN reservations r USING (passenger_id, flight_id, travel_date)
    LEFT JOIN check_in c USING (passenger_id, flight_id, travel_date, seat_num)
"""

FLIGHT_RESERVATION_JOIN = """
    SELECT f.*, res_id, passenger_id, class, seat_num
    FROM flights f LEFT JOIN reservations USING (flight_id)
"""

TABLE_PREVIEW = "SELECT * FROM passenger ORDER BY passenger_id LIMIT 5"

TOP_K_BY_KEY = """
    SELECT ordering, place::INT AS place, res_id, seat_num FROM (
        SELECT res_id, seat_num,
            row_number() OVER (ORDER BY res_id) AS number_asc,
            row_number() OVER (ORDER BY res_id DESC) AS number_desc,
            row_number() OVER (ORDER BY res_id::TEXT) AS text_asc,
            row_number() OVER (ORDER BY res_id::TEXT DESC) AS text_desc
        FROM reservations
    ) UNPIVOT (place FOR ordering IN (number_asc, number_desc, text_asc, text_desc))
    WHERE place <= 5
"""

REPORT_SUITE = f"""
    SELECT 'flight_schedule' AS report, *, NULL::DOUBLE AS measure FROM ({FLIGHT_SCHEDULE})
    UNION ALL
    SELECT 'top_routes', NULL, source, dest, NULL, total_requests FROM ({TOP_ROUTES})
    UNION ALL
    SELECT 'seat_availability', flight_id, NULL, NULL, NULL, seats_available
    FROM ({SEAT_AVAILABILITY})
    UNION ALL
    SELECT 'flight_occupancy', flight_id, NULL, NULL, NULL, percent_full FROM ({FLIGHT_OCCUPANCY})
"""
