"""Identity resolution job that links requests from the same traveller."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from seatledger.operators.identities import resolve_identities
from seatledger.schemas import TRAVELLER_COLUMNS
from seatledger.sources.tables import StoredTable

MATCH_COLUMNS = (*TRAVELLER_COLUMNS, "age")


class TravellerTables(NamedTuple):
    """Each traveller's details from their first request, and the request-to-traveller mapping."""

    travellers: StoredTable
    requests: StoredTable


def build_traveller_tables(requests: DataFrame, output_dir: str) -> TravellerTables:
    """Link raw requests matching on three of the four columns and write the traveller tables."""
    spark = requests.sparkSession
    tables = TravellerTables(
        StoredTable(spark, f"{output_dir}/travellers"),
        StoredTable(spark, f"{output_dir}/requests"),
    )
    resolved_df = resolve_identities(requests, "row_ord", MATCH_COLUMNS)
    tables.requests.replace(resolved_df.toDF("row_ord", "traveller_id", "requests"))
    first_requests = (
        tables.requests.read()
        .filter("row_ord = traveller_id")
        .join(requests, "row_ord")
    )
    tables.travellers.replace(
        first_requests.select("traveller_id", *MATCH_COLUMNS, "requests")
    )
    return tables
