"""End-to-end pipeline: build from workbooks, normalize the CSV export and run a query."""

from pyspark.sql import DataFrame, SparkSession

from seatledger.operators.sql import run_select
from seatledger.plans.build_database import (
    ReservationDatabase,
    build_reservation_database,
)
from seatledger.plans.normalize_export import normalize_export

FLIGHT_LOADS_SQL = """
    WITH booked AS (
        SELECT flight_id, count(*) AS bookings, sum(greatest(npass, 0)) AS seats_requested
        FROM (SELECT DISTINCT flight_id, passenger_id FROM links)
        JOIN Passengers USING (passenger_id)
        GROUP BY flight_id
    ),
    sold AS (
        SELECT flight_id, count(DISTINCT res_id) AS seats_sold FROM links GROUP BY flight_id
    )
    SELECT flight_id, source, dest, travel_date, bookings, seats_requested, seats_sold
    FROM Flights
    JOIN booked USING (flight_id)
    JOIN sold USING (flight_id)
"""


def run_pipeline(
    spark: SparkSession,
    workbooks_path: str,
    airports_path: str,
    output_dir: str,
    statement: str = FLIGHT_LOADS_SQL,
    namespace_prefix: str = "",
    resume: bool = False,
) -> DataFrame:
    """Build the database, normalize its export and query only the normalized tables.

    With ``resume``, skip the build if an earlier run left a completed export.
    """
    operational_dir = f"{output_dir}/operational"
    normalized_dir = f"{output_dir}/normalized"
    export = ReservationDatabase(spark, operational_dir).export
    if not (resume and export.exists()):
        namespace = f"{namespace_prefix}operational"
        build_reservation_database(
            spark, workbooks_path, airports_path, operational_dir, namespace
        )
    database = normalize_export(
        spark, export.path, normalized_dir, namespace=f"{namespace_prefix}normalized"
    )
    return run_select(spark, database.tables.read_all(), statement)
