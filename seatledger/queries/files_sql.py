"""DuckDB reference SQL for the file queries that can be expressed in SQL."""

from seatledger.schemas import TEXT, WIDE

AIRPORT_LIST_SCAN = (
    "SELECT line AS iata_code FROM airport_lines WHERE trim(line, e' \\t') != ''"
)

_ROUND_TRIP_COLUMNS = (
    f"nullif({c}, '') AS {c}" if dtype == TEXT else c for c, dtype in WIDE.types.items()
)
CSV_EXPORT = f"SELECT {', '.join(_ROUND_TRIP_COLUMNS)} FROM wide_seats"
