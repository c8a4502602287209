"""Tests for SQL statements and row-level changes on stored tables."""

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import VarcharType

from seatledger.operators import changes
from seatledger.operators.sql import StatementError, run_select
from seatledger.plans import row_changes
from seatledger.queries import changes_sql, inputs
from seatledger.schemas import INT, RESERVATIONS, TableDefinition
from seatledger.sources.dataset import read_table, read_tables
from tests.helpers import assert_rows

SEATS = TableDefinition({"id": INT, "seat": VarcharType(4)}, key=("id",))
STORED_ROWS = [(1, "E1"), (2, "F1"), (3, None)]


def test_updates_read_old_values_and_reject_key_violations_atomically(spark):
    table = inputs.create_scratch_table(spark, "seats")
    table.replace(spark.createDataFrame(STORED_ROWS, SEATS.schema))
    updates = [
        (col("seat") != "E1", {"id": col("id") + 10, "seat": col("id")}),
        (col("id") == 1, {"id": lit(3), "seat": lit("x")}),
        (col("id") == 1, {"id": lit(None)}),
        (lit(True), {"id": -col("id")}),
    ]
    results = row_changes.apply_updates(
        table, map(row_changes.Update._make, updates), ["id"]
    )
    assert [result if isinstance(result, int) else None for result in results] == [
        1,
        None,
        None,
        3,
    ]
    assert sorted(table.read().collect()) == [(-12, "2"), (-3, None), (-1, "E1")]


def test_run_select_preserves_session_temp_views(spark):
    spark.range(7).createOrReplaceTempView("numbers")
    tables = {"Numbers": spark.range(2)}
    assert (
        run_select(spark, tables, "WITH n AS (SELECT * FROM numbers) TABLE n;").count()
        == 2
    )
    with pytest.raises(StatementError):
        run_select(spark, tables, "DROP VIEW numbers")
    assert spark.table("numbers").count() == 7


def test_outcomes_match_sequential_log_replay(spark, awkward, many_partitions):
    existing_keys = {row["res_id"] for row in awkward.rows("reservations")}
    expected = awkward.sql(
        "SELECT DISTINCT * FROM reservation_changes ORDER BY change_id"
    )
    for change in expected:
        key = change["res_id"]
        verb = (change["verb"] or "").encode().upper()
        if key is None or verb not in (b"INSERT", b"DELETE"):
            change["outcome"] = "invalid"
        elif verb == b"INSERT":
            change["outcome"] = "duplicate key" if key in existing_keys else "inserted"
            existing_keys.add(key)
        else:
            change["outcome"] = "deleted" if key in existing_keys else "no such row"
            existing_keys.discard(key)
    table, log = read_tables(
        spark, awkward.folder, "reservations", "reservation_changes"
    )
    assert_rows(
        changes.compute_statement_outcomes(table, log, RESERVATIONS.key), expected
    )


@pytest.fixture
def stored(spark, awkward):
    table = inputs.create_scratch_table(spark, "reservations")
    table.replace(read_table(spark, awkward.folder, "reservations"))
    return table


def test_reinserting_batch_rejects_all_rows(spark, awkward, stored):
    log = read_table(spark, awkward.folder, "reservation_changes")
    inserts = log.filter(changes.has_verb("INSERT"))
    rejects = inputs.create_scratch_table(spark, "refused")
    for _ in range(2):
        row_changes.insert_rows(stored, inserts, RESERVATIONS.key, rejects)
    assert_rows(stored.read(), awkward.sql(changes_sql.INSERT_ROWS))
    assert rejects.read().count() == inserts.distinct().count()
    assert {row.reason for row in rejects.read().collect()} == {
        "null key",
        "duplicate key",
    }


def test_upsert_changes_is_idempotent(spark, awkward, stored):
    log = read_table(spark, awkward.folder, "reservation_changes")
    quarantine = inputs.create_scratch_table(spark, "invalid")
    for _ in range(2):
        row_changes.upsert_changes(stored, log, RESERVATIONS.key, quarantine)
    assert_rows(stored.read(), awkward.sql(changes_sql.UPSERT_RESERVATIONS))
    assert {row.reason for row in quarantine.read().collect()} == {
        "null key",
        "unknown verb",
    }


def test_delete_returns_affected_row_count_and_is_idempotent(awkward, stored):
    expected_count = len(awkward.sql("FROM reservations WHERE class = 'first'"))
    deleted_counts = [
        row_changes.delete_rows(stored, col("class") == "first") for _ in range(2)
    ]
    assert deleted_counts == [expected_count, 0]
