"""SQL statement and DML queries. Writes go to scratch copies, never the source dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, isnull, lit

from seatledger.functions.temporal import timestamp_literal
from seatledger.operators.changes import (
    INSERT,
    has_verb,
    build_row_history,
    compute_statement_outcomes,
)
from seatledger.operators.frames import union_all
from seatledger.operators.ordering import top_k
from seatledger.operators.sql import run_select
from seatledger.plans import row_changes
from seatledger.plans.normalize_export import store_as_text
from seatledger.plans.statements import StatementSession
from seatledger.queries import inputs
from seatledger.schemas import RESERVATIONS
from seatledger.sources.dataset import read_table, read_tables
from seatledger.sources.scratch import materialize
from seatledger.sources.tables import StoredTable

ROUTE_SUMMARY = """
    WITH routed AS (
        SELECT source, dest, flight_id, passenger_id, res_id, age
        FROM links
        JOIN Flights USING (flight_id)
        JOIN Passengers USING (passenger_id)
    ),
    distinct_ids AS (
        SELECT source, dest, flight_id, passenger_id, age, res_id
        FROM routed
        GROUP BY source, dest, GROUPING SETS ((flight_id), (passenger_id, age), (res_id))
    )
    SELECT
        source,
        dest,
        count(flight_id) AS flights,
        count(passenger_id) AS bookings,
        count(res_id) AS seats,
        avg(age) AS avg_age
    FROM distinct_ids
    GROUP BY source, dest
"""

LATEST_RESERVATIONS = """
    SELECT res_id, seat_num, (SELECT count(*) FROM Reservations) AS table_rows
    FROM Reservations ORDER BY res_id DESC LIMIT 5
"""
SESSION_STATEMENTS = (
    LATEST_RESERVATIONS,
    "INSERT INTO Reservations (res_id, seat_num) VALUES ('E1', 'EX')",
    "INSERT INTO Reservations (res_id, seat_num) VALUES ('E1', 'EX')",
    "DELETE FROM Reservations WHERE res_id = 'E1'",
)


def _copy_reservations(spark: SparkSession, data_dir: str) -> StoredTable:
    table = inputs.create_scratch_table(spark, "reservations")
    table.replace(read_table(spark, data_dir, "reservations"))
    return table


def sql_over_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the normalized tables for flight, booking and seat counts and mean age per route."""
    # Rebalance keyed tables so they join like stored ones and Spark can split skewed link partitions.
    tables = {
        name: df.hint("rebalance") if key else df
        for name, (df, key) in inputs.build_normalized_tables(spark, data_dir).items()
    }
    return run_select(spark, tables, ROUTE_SUMMARY)


def statement_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last five reservations after each step: select, insert, rejected insert, delete."""
    reservations_fragment = inputs.build_normalized_tables(spark, data_dir)[
        "Reservations"
    ]
    namespace = inputs.create_scratch_namespace(spark, "normalized")
    store_as_text(namespace, {"Reservations": reservations_fragment})
    session = StatementSession(namespace)
    snapshots = []
    for step, result in enumerate(session.run(SESSION_STATEMENTS), start=1):
        latest_df = top_k(
            session.execute(LATEST_RESERVATIONS).rows, [desc("res_id")], 5
        )
        snapshots.append(
            latest_df.selectExpr(
                f"{step} AS step", "*", f"{result.accepted} AS accepted"
            )
        )
    return union_all(snapshots)


def insert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reservations after appending the change log's inserts with new, non-null keys."""
    table = _copy_reservations(spark, data_dir)
    inserts = read_table(spark, data_dir, "reservation_changes").filter(
        has_verb(INSERT)
    )
    row_changes.insert_rows(
        table, inserts, RESERVATIONS.key, inputs.create_scratch_table(spark, "refused")
    )
    return table.read()


def delete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reservations after deleting economy seats on flights before the report week."""
    table = _copy_reservations(spark, data_dir)
    is_before_start = col("travel_date") < timestamp_literal(inputs.START)
    row_changes.delete_rows(table, (col("class") == "economy") & is_before_start)
    return table.read()


def update_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reservations after three updates, one of which is rejected for duplicate keys."""
    table = _copy_reservations(spark, data_dir)
    is_before_start = col("travel_date") < timestamp_literal(inputs.START)
    cabin = col("class")
    postpone_assignments = {
        "travel_date": expr("travel_date + INTERVAL 24 HOURS"),
        "seat_num": lit(None),
    }
    updates = [
        row_changes.Update(
            (cabin == "economy") & is_before_start, postpone_assignments
        ),
        row_changes.Update(cabin == "first", {"res_id": lit(0), "seat_num": lit("EX")}),
        row_changes.Update(
            isnull("seat_num") & ~is_before_start, {"class": lit("business")}
        ),
    ]
    row_changes.apply_updates(table, updates, RESERVATIONS.key)
    return table.read()


def upsert_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reservations after merging the latest statement per key from the change log."""
    table = _copy_reservations(spark, data_dir)
    change_log = read_table(spark, data_dir, "reservation_changes")
    row_changes.upsert_changes(
        table,
        change_log,
        RESERVATIONS.key,
        inputs.create_scratch_table(spark, "invalid"),
    )
    return table.read()


def replay_reservation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reservations after replaying the change log in order, enforcing the primary key."""
    reservations, change_log = read_tables(
        spark, data_dir, "reservations", "reservation_changes"
    )
    output_table = inputs.create_scratch_table(spark, "reservations")
    outcomes_table = inputs.create_scratch_table(spark, "outcomes")
    row_changes.replay_changes(
        reservations, change_log, RESERVATIONS.key, output_table, outcomes_table
    )
    return output_table.read()


def reservation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each reservation with its validity period (SCD Type 2)."""
    reservations, change_log = read_tables(
        spark, data_dir, "reservations", "reservation_changes"
    )
    outcomes = materialize(
        compute_statement_outcomes(reservations, change_log, RESERVATIONS.key)
    )
    history_table = inputs.create_scratch_table(spark, "history")
    history_table.replace(build_row_history(reservations, outcomes, RESERVATIONS.key))
    return history_table.read()
