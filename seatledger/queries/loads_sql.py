"""DuckDB reference SQL for the load queries that can be expressed in SQL."""

from seatledger.queries.bookings_sql import WITH_SOLD_SEATS
from seatledger.queries.files_sql import AIRPORT_LIST_SCAN
from seatledger.queries.normalization_sql import WITH_DECOMPOSED
from seatledger.schemas import NORMALIZED_NAMES

TABLE_BULK_LOAD = f"""{WITH_SOLD_SEATS},
    verdicts(table_name, fits) AS (
        SELECT 'passenger', greatest(length(firstname), length(lastname), length(address)) <= 50
            AND greatest(length(source), length(dest), length(class)) <= 20 FROM passengers
        UNION ALL SELECT 'flights', greatest(length(source), length(dest)) <= 20
            FROM passengers GROUP BY flight_id, source, dest
        UNION ALL SELECT unnest(['reservations', 'check_in']), true FROM sold
        UNION ALL SELECT 'airports', length(iata_code) <= 10 FROM ({AIRPORT_LIST_SCAN})
        UNION ALL SELECT 'class', length(class) <= 50 FROM bookings GROUP BY class
        UNION ALL SELECT 'seats', true FROM cabins SEMI JOIN bookings ON class = name
    )
    SELECT table_name, count(*) FILTER (fits) AS loaded_rows,
        count(*) FILTER (NOT fits) AS refused_rows
    FROM unnest(['passenger', 'class', 'seats', 'airports', 'flights', 'reservations', 'check_in'])
        AS names(table_name)
    LEFT JOIN verdicts USING (table_name) GROUP BY table_name
"""

_AS_TEXT = (
    "if(typeof(COLUMNS(*)) = 'TIMESTAMP', (COLUMNS(*)::TEXT)[:19], COLUMNS(*)::TEXT)"
)

NORMALIZED_TEXT_CELLS = WITH_DECOMPOSED + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {key} AS key_value, column_name, cell_value FROM (
        SELECT * FROM (SELECT {_AS_TEXT} FROM {table})
        WHERE coalesce(length(COLUMNS(*)), 0) <= 50
    ) UNPIVOT INCLUDE NULLS (cell_value FOR column_name IN (COLUMNS(* EXCLUDE ({key}))))"""
    for (key,), table in NORMALIZED_NAMES.items()
)

PASSENGER_COPY = "SELECT * FROM passenger"
