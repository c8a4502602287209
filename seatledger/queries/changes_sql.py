"""DuckDB reference SQL for the statement and DML queries."""

from seatledger.queries.normalization_sql import WITH_DECOMPOSED

_COLUMNS = "res_id, flight_id, passenger_id, class, travel_date, seat_num"

_STATEMENTS_CTE = """
    statements AS (
        SELECT DISTINCT *, translate(verb, 'deilnrst', 'DEILNRST') AS action
        FROM reservation_changes WHERE res_id IS NOT NULL AND action IN ('INSERT', 'DELETE')
    )"""

ROUTE_SUMMARY = f"""{WITH_DECOMPOSED},
    routed AS (
        SELECT *, row_number() OVER (PARTITION BY source, dest, passenger_id) AS nth
        FROM links JOIN Flights USING (flight_id) JOIN Passengers USING (passenger_id)
    )
    SELECT source, dest, count(DISTINCT flight_id) AS flights,
        count(DISTINCT passenger_id) AS bookings, count(DISTINCT res_id) AS seats,
        avg(age) FILTER (nth = 1) AS avg_age
    FROM routed GROUP BY source, dest
"""

STATEMENT_SESSION = f"""{WITH_DECOMPOSED},
    states AS (
        SELECT unnest([1, 2, 3, 4]) AS step, res_id::TEXT AS res_id, seat_num FROM Reservations
        UNION ALL SELECT unnest([2, 3]), 'E1', 'EX'
    )
    SELECT step, row_number() OVER (PARTITION BY step ORDER BY res_id DESC)::INT AS place, res_id,
        seat_num, count(*) OVER (PARTITION BY step) AS table_rows, step != 3 AS accepted
    FROM states QUALIFY place <= 5
"""

INSERT_ROWS = f"""WITH {_STATEMENTS_CTE}
    SELECT * FROM reservations
    UNION ALL (
        SELECT DISTINCT ON (res_id) {_COLUMNS} FROM statements ANTI JOIN reservations USING (res_id)
        WHERE action = 'INSERT' ORDER BY change_id
    )
"""

DELETE_ROWS = """
    SELECT * FROM reservations WHERE (class = 'economy' AND travel_date < '2100-01-01') IS NOT TRUE
"""

UPSERT_RESERVATIONS = f"""WITH {_STATEMENTS_CTE}
    SELECT * FROM reservations ANTI JOIN statements USING (res_id)
    UNION ALL
    SELECT {_COLUMNS} FROM (SELECT DISTINCT ON (res_id) * FROM statements ORDER BY change_id DESC)
    WHERE action = 'INSERT'
"""

# For each key, keep the first row inserted after its last delete.
REPLAY_RESERVATION_CHANGES = f"""WITH {_STATEMENTS_CTE},
    offered AS (
        SELECT NULL::BIGINT AS change_id, * FROM reservations
        UNION ALL SELECT change_id, {_COLUMNS} FROM statements WHERE action = 'INSERT'
    ),
    deletes AS (
        SELECT res_id, max(change_id) AS last_delete FROM statements
        WHERE action = 'DELETE' GROUP BY res_id
    )
    SELECT DISTINCT ON (res_id) {_COLUMNS} FROM offered LEFT JOIN deletes USING (res_id)
    WHERE last_delete IS NULL OR change_id > last_delete
    ORDER BY change_id NULLS FIRST
"""

UPDATED_RESERVATIONS = """
    WITH postponed AS (
        SELECT * EXCLUDE (hit) REPLACE (
            if(hit, travel_date + INTERVAL 24 HOURS, travel_date) AS travel_date,
            if(hit, NULL, seat_num) AS seat_num)
        FROM (SELECT *, class = 'economy' AND travel_date < '2100-01-01' AS hit FROM reservations)
    ),
    renumbered AS (
        SELECT * EXCLUDE (hit) REPLACE (
            if(hit, 0, res_id) AS res_id, if(hit, 'EX', seat_num) AS seat_num)
        FROM (
            SELECT *, class = 'first' AND (
                SELECT count(DISTINCT if(class = 'first', 0, res_id)) = count(*) FROM postponed
            ) AS hit FROM postponed
        )
    )
    SELECT * REPLACE (
        if(seat_num IS NULL AND travel_date >= '2100-01-01', 'business', class) AS class)
    FROM renumbered
"""

# A statement takes effect only if its operation differs from the previous one for the same key.
RESERVATION_HISTORY = f"""WITH {_STATEMENTS_CTE},
    events AS (
        SELECT * FROM (
            SELECT *, 'INSERT' AS action FROM reservations UNION ALL BY NAME FROM statements
        )
        QUALIFY action != lag(action, 1, 'DELETE')
            OVER (PARTITION BY res_id ORDER BY change_id NULLS FIRST)
    )
    SELECT {_COLUMNS}, ((row_number() OVER life + 1) // 2)::INT AS version_no,
        change_id AS opened_by, issued_at AS valid_from,
        lead(change_id) OVER life AS closed_by, lead(issued_at) OVER life AS valid_to
    FROM events WINDOW life AS (PARTITION BY res_id ORDER BY change_id NULLS FIRST)
    QUALIFY action = 'INSERT'
"""
