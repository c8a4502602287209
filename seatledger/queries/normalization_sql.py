"""DuckDB reference SQL for the normalization queries."""

from seatledger.queries.normalization import CLOSURE_START_SETS
from seatledger.schemas import WIDE

_BOOKING_COLUMNS = [
    "firstname",
    "lastname",
    "address",
    "age",
    "class",
    "booking_time",
    "npass",
]

# Declared dependencies of non-key columns, as (table, determinant, kind, dependents).
_DECLARED_DEPENDENCIES = [
    ("wide_seats", "passenger_id", "partial", _BOOKING_COLUMNS),
    ("wide_seats", "flight_id", "partial", ["source", "dest", "travel_date"]),
    ("wide_seats", "res_id", "partial", ["seat_num"]),
    ("wide_seats", "check_in_id", "partial", ["check_in_date"]),
    ("reservations", "flight_id", "partial", ["travel_date"]),
    ("reservations", "seat_num", "partial", ["class"]),
    ("reservations", "passenger_id", "transitive", ["travel_date"]),
    ("passenger", "passenger_id", "full", ["flight_id"]),
    ("passenger", "flight_id", "transitive", ["source", "dest", "travel_date"]),
    ("flights", "flight_id", "full", ["source", "destination", "travel_date"]),
]

TRANSITIVE_DEPENDENCIES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS relation, '{lhs}' AS lhs, '{rhs}' AS rhs, '{kind}' AS kind,
        count(*) AS n_groups, count(*) FILTER (variants > 1) AS violating_groups,
        coalesce(sum(size - variants), 0)::BIGINT AS redundant_rows, violating_groups = 0 AS holds
    FROM (
        SELECT count(*) AS size, count(DISTINCT row({rhs})) AS variants FROM {table} GROUP BY {lhs}
    )"""
    for table, lhs, kind, dependents in _DECLARED_DEPENDENCIES
    for rhs in dependents
)

PARTIAL_DEPENDENCIES = f"""
    SELECT * EXCLUDE (kind) FROM ({TRANSITIVE_DEPENDENCIES}) WHERE kind = 'partial'
"""

FD_VALIDATION = f"""
    SELECT * EXCLUDE (relation, kind) FROM ({TRANSITIVE_DEPENDENCIES}) WHERE relation = 'wide_seats'
"""

SECOND_AND_THIRD_NORMAL_FORM = f"""
    SELECT relation, normal_form, NOT bool_or(violates) AS ok,
        count(*) FILTER (violates) AS declared_violations,
        count(*) FILTER (violates AND holds) AS confirmed_violations
    FROM (
        SELECT relation, holds, unnest(['2NF', '3NF']) AS normal_form,
            unnest([kind = 'partial', kind != 'full']) AS violates
        FROM ({TRANSITIVE_DEPENDENCIES})
    )
    GROUP BY relation, normal_form
"""

FD_VIOLATION_ROWS = " UNION ALL ".join(
    f"""(
    SELECT line_no, '{lhs}' AS lhs, '{rhs}' AS rhs, first(line_no) OVER same AS first_line_no
    FROM wide_seats WHERE {lhs} IS NOT NULL
    WINDOW same AS (PARTITION BY {lhs} ORDER BY line_no)
    QUALIFY {rhs} IS DISTINCT FROM first({rhs}) OVER same)"""
    for table, lhs, _, dependents in _DECLARED_DEPENDENCIES
    for rhs in dependents
    if table == "wide_seats"
)

ATTRIBUTE_CLOSURE = " UNION ALL ".join(f"""
    SELECT '{start_set}' AS start_set, attribute FROM (
        SELECT coalesce(max(COLUMNS(*)), 0) AS '\\0'
        FROM (SELECT count(DISTINCT row(COLUMNS(*))) AS '\\0' FROM wide_seats GROUP BY {start_set})
    ) UNPIVOT (variants FOR attribute IN ({", ".join(WIDE.columns)}))
    WHERE variants <= 1""" for start_set in map(",".join, CLOSURE_START_SETS))

NEAR_DEPENDENCIES = f"""
    WITH cells AS (
        SELECT line_no, unnest({WIDE.columns}) AS name,
            unnest([{", ".join(f"{column}::TEXT" for column in WIDE.columns)}]) AS cell
        FROM wide_seats
    ),
    pairs AS (
        SELECT a.name AS lhs, b.name AS rhs, a.cell, count(*) AS n
        FROM cells a JOIN cells b ON a.line_no = b.line_no AND a.name != b.name
        GROUP BY a.name, b.name, a.cell, b.cell
    )
    SELECT lhs, rhs, sum(size)::BIGINT AS n_rows, sum(size - commonest)::BIGINT AS rows_to_fix
    FROM (SELECT lhs, rhs, sum(n) AS size, max(n) AS commonest FROM pairs GROUP BY lhs, rhs, cell)
    GROUP BY lhs, rhs HAVING 100 * rows_to_fix <= n_rows
"""

WITH_DECOMPOSED = f"""
    WITH Passengers AS (
        SELECT DISTINCT ON (passenger_id) passenger_id, {", ".join(_BOOKING_COLUMNS)}
        FROM wide_seats WHERE passenger_id IS NOT NULL ORDER BY line_no
    ),
    Flights AS (
        SELECT DISTINCT ON (flight_id) flight_id, source, dest, travel_date
        FROM wide_seats WHERE flight_id IS NOT NULL ORDER BY line_no
    ),
    Reservations AS (
        SELECT DISTINCT ON (res_id) res_id, seat_num
        FROM wide_seats WHERE res_id IS NOT NULL ORDER BY line_no
    ),
    check_ins AS (
        SELECT DISTINCT ON (check_in_id) check_in_id, check_in_date
        FROM wide_seats WHERE check_in_id IS NOT NULL ORDER BY line_no
    ),
    links AS (SELECT DISTINCT passenger_id, flight_id, res_id, check_in_id FROM wide_seats)"""

DECOMPOSE_RELATION = f"""{WITH_DECOMPOSED}
    SELECT table_name, {", ".join(WIDE.columns)} FROM (
        SELECT 'Passengers' AS table_name, * FROM Passengers
        UNION ALL BY NAME SELECT 'Flights' AS table_name, * FROM Flights
        UNION ALL BY NAME SELECT 'Reservations' AS table_name, * FROM Reservations
        UNION ALL BY NAME SELECT 'check_ins' AS table_name, * FROM check_ins
        UNION ALL BY NAME SELECT 'links' AS table_name, * FROM links
    )
"""

LOSSLESS_JOIN_CHECK = f"""{WITH_DECOMPOSED},
    original AS (SELECT DISTINCT * EXCLUDE (line_no) FROM wide_seats),
    rebuilt AS (
        SELECT {", ".join(WIDE.columns)} FROM links
        LEFT JOIN Passengers USING (passenger_id) LEFT JOIN Flights USING (flight_id)
        LEFT JOIN Reservations USING (res_id) LEFT JOIN check_ins USING (check_in_id)
    )
    SELECT flight_id, count(*) FILTER (side = 'original') AS original_rows,
        count(*) FILTER (side = 'rebuilt') AS rebuilt_rows,
        count(*) FILTER (side = 'lost') AS lost_rows,
        count(*) FILTER (side = 'spurious') AS spurious_rows,
        lost_rows + spurious_rows = 0 AS lossless
    FROM (
        SELECT flight_id, 'original' AS side FROM original
        UNION ALL SELECT flight_id, 'rebuilt' FROM rebuilt
        UNION ALL SELECT flight_id, 'lost' FROM (FROM original EXCEPT FROM rebuilt)
        UNION ALL SELECT flight_id, 'spurious' FROM (FROM rebuilt EXCEPT FROM original)
    )
    GROUP BY flight_id
"""

_REPAIR_DETERMINANTS = {
    rhs: lhs
    for table, lhs, _, dependents in _DECLARED_DEPENDENCIES
    for rhs in dependents
    if table == "wide_seats" and rhs != "class"
}
_MAJORITY_VALUE_EXPRS = ", ".join(f"""coalesce((
        SELECT {rhs} FROM wide_seats WHERE {lhs} = line.{lhs} AND {rhs} IS NOT NULL
        GROUP BY {rhs} ORDER BY count(*) DESC, min(line_no) LIMIT 1
    ), {rhs}) AS {rhs}""" for rhs, lhs in _REPAIR_DETERMINANTS.items())
_CHANGE_COUNT_EXPR = " + ".join(
    f"(mended.{c} IS DISTINCT FROM wide_seats.{c})::INT" for c in _REPAIR_DETERMINANTS
)

MAJORITY_REPAIRED_LINES = f"""
    SELECT mended.*, {_CHANGE_COUNT_EXPR} AS cells_changed
    FROM (SELECT * REPLACE ({_MAJORITY_VALUE_EXPRS}) FROM wide_seats line) mended
    JOIN wide_seats USING (line_no)
"""
