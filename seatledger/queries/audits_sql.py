"""DuckDB reference SQL for the audit queries."""

from itertools import permutations

from seatledger.queries.audits import DECLARED_KEYS, STORED_TABLES, SUPERKEY_CANDIDATES
from seatledger.schemas import OPERATIONAL_TABLES, WIDE_SEATS

DATASET_PROFILE = " UNION ALL ".join(
    f"""
    SELECT {position} AS column_no, '{column}' AS column_name, '{data_type.simpleString()}' AS data_type,
        count(*) AS n_rows, 17 AS n_columns, count(*) - count({column}) AS null_rows,
        count(DISTINCT {column}) AS distinct_values
    FROM wide_seats"""
    for position, (column, data_type) in enumerate(WIDE_SEATS.types.items(), start=1)
)

KEY_VIOLATIONS = """
    SELECT passenger_id, flight_id, res_id, check_in_id, count(*) AS n_rows,
        min(line_no) AS first_line_no,
        passenger_id IS NULL OR flight_id IS NULL OR res_id IS NULL OR check_in_id IS NULL
            AS has_null,
        count(*) > 1 AS is_repeated
    FROM wide_seats GROUP BY passenger_id, flight_id, res_id, check_in_id
    HAVING has_null OR is_repeated
"""

ATOMIC_VALUE_CHECK = f"""
    SELECT 'wide_seats' AS relation, unnest({WIDE_SEATS.columns}) AS column_name,
        count(*) AS n_rows, 0::BIGINT AS non_atomic_rows
    FROM wide_seats
    UNION ALL
    SELECT 'embeddings', unnest(['vec_id', 'embedding', 'label']), count(*),
        unnest([0, count(embedding), 0])
    FROM embeddings
"""

_VIOLATION_COUNTS = " UNION ALL ".join(f"""
    SELECT '{table}' AS relation,
        count(*) FILTER ({" OR ".join(f"{column} IS NULL" for column in key)}) AS null_key_rows,
        count(*) - count(DISTINCT row({", ".join(key)})) AS duplicate_rows,
        count({"embedding" if table == "embeddings" else "NULL"}) AS non_atomic_rows
    FROM {table}""" for table, key in DECLARED_KEYS.items())

FIRST_NORMAL_FORM = f"""
    SELECT *, null_key_rows + duplicate_rows + non_atomic_rows = 0 AS ok, CASE
        WHEN null_key_rows > 0 THEN 'Primary key has null values.'
        WHEN duplicate_rows > 0 THEN 'Found duplicate values in keys.'
        WHEN non_atomic_rows > 0 THEN 'Non-regular values found.'
    END AS reason
    FROM ({_VIOLATION_COUNTS})
"""

SUPERKEY_CHECK = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS relation, '{",".join(columns)}' AS attributes, count(*) AS n_rows,
        count(DISTINCT row({", ".join(columns)})) AS n_distinct, n_rows = n_distinct AS is_superkey
    FROM {table}"""
    for table, column_sets in SUPERKEY_CANDIDATES.items()
    for columns in column_sets
)

REFERENTIAL_INTEGRITY_AUDIT = """
    SELECT 'passenger_flight' AS rule, passenger_id AS row_id
    FROM passenger ANTI JOIN flights USING (flight_id)
    UNION ALL
    SELECT 'reservation_flight', res_id FROM reservations ANTI JOIN flights USING (flight_id)
    UNION ALL
    SELECT 'reservation_passenger', res_id
    FROM reservations ANTI JOIN passenger USING (passenger_id)
    UNION ALL
    SELECT 'reservation_date', res_id FROM reservations r JOIN flights f USING (flight_id)
    WHERE r.travel_date IS DISTINCT FROM f.travel_date
    UNION ALL
    SELECT 'check_in_seat', check_in_id
    FROM check_in ANTI JOIN reservations USING (flight_id, passenger_id, seat_num)
"""

DOUBLE_BOOKED_SEATS = """
    SELECT flight_id, seat_num, count(*) AS times_sold, count(DISTINCT passenger_id) AS bookings,
        min(res_id) AS first_res_id, max(res_id) AS last_res_id
    FROM reservations WHERE flight_id IS NOT NULL AND seat_num IS NOT NULL
    GROUP BY flight_id, seat_num HAVING count(*) > 1
"""

DUPLICATE_FLIGHTS = """
    SELECT flight_id, first(flight_id) OVER (
            PARTITION BY source, destination, travel_date ORDER BY length(flight_id), flight_id
        ) AS kept_flight_id, source, destination, travel_date
    FROM flights WHERE COLUMNS(*) IS NOT NULL QUALIFY flight_id != kept_flight_id
"""

FOREIGN_KEY_DISCOVERY = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS relation, '{field.name}' AS column_name, '{target}' AS key_relation,
        '{key.name}' AS key_column, count(t.{field.name}) AS filled_rows,
        filled_rows - count(k.{key.name}) AS orphan_rows,
        count(DISTINCT k.{key.name}) / (SELECT nullif(count(*), 0) FROM {target}) AS key_coverage
    FROM {table} t LEFT JOIN {target} k ON t.{field.name} = k.{key.name}
    HAVING 20 * orphan_rows <= filled_rows
        AND 2 * count(DISTINCT k.{key.name}) >= (SELECT nullif(count(*), 0) FROM {target})"""
    for table, target in permutations(STORED_TABLES, 2)
    for key in [OPERATIONAL_TABLES[target].schema[0]]
    for field in OPERATIONAL_TABLES[table].schema
    if field.dataType == key.dataType
)

UNKNOWN_AIRPORT_CODES = """
    WITH uses AS (
        SELECT source AS code, 'source' AS role FROM booking_requests
        UNION ALL SELECT dest, 'dest' FROM booking_requests
        UNION ALL SELECT line, 'list' FROM airport_lines
    ),
    tidied AS (
        SELECT *, translate(
            trim(code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS tidy
        FROM uses WHERE code IS NOT NULL
    )
    SELECT code, count(*) FILTER (role = 'source') AS as_source,
        count(*) FILTER (role = 'dest') AS as_dest,
        tidy != '' AND tidy IN (SELECT tidy FROM tidied WHERE role = 'list') AS near_match
    FROM tidied GROUP BY code, tidy HAVING NOT bool_or(role = 'list')
"""
