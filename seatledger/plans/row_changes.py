"""Row-level DML jobs for stored tables. A table is never left partially modified."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count_if

from seatledger.concurrency import run_together
from seatledger.operators import changes
from seatledger.operators.profiling import PrimaryKeyError, require_primary_key
from seatledger.sources.scratch import materialize
from seatledger.sources.tables import StoredTable

log = logging.getLogger(__name__)


def insert_rows(
    table: StoredTable, inserts: DataFrame, key: Sequence[str], quarantine: StoredTable
) -> None:
    """Append rows with a new key, matching columns by name. Quarantine the rest with a reason."""
    existing_df = table.read()
    validated_df = materialize(changes.validate_inserts(existing_df, inserts, key))
    quarantine.replace(validated_df.filter("reason IS NOT NULL"))
    table.append(validated_df.filter("reason IS NULL").to(existing_df.schema))


def delete_rows(table: StoredTable, condition: Column) -> int:
    """Delete the rows matching ``condition`` and return the deleted row count."""
    observation = Observation()
    flagged_df = table.read().withColumn("_doomed", condition)
    flagged_df = flagged_df.observe(observation, count_if("_doomed").alias("deleted"))
    table.replace(changes.delete_rows(flagged_df, col("_doomed")).drop("_doomed"))
    deleted_count = observation.get["deleted"]
    log.info("%s: %d rows deleted", table.path, deleted_count)
    return deleted_count


class Update(NamedTuple):
    condition: Column
    assignments: Mapping[str, Column]


def update_rows(table: StoredTable, update: Update, key: Sequence[str]) -> int:
    """Apply an update and return the matched row count. Raise on a primary key violation."""
    existing_df = table.read()
    if update.assignments.keys() & set(key):
        require_primary_key(changes.update_rows(existing_df, *update), key, table.path)
    observation = Observation()
    observed_df = existing_df.observe(
        observation, count_if(update.condition).alias("updated")
    )
    table.replace(changes.update_rows(observed_df, *update))
    log.info("%s: %d rows updated", table.path, observation.get["updated"])
    return observation.get["updated"]


def apply_updates(
    table: StoredTable, updates: Iterable[Update], key: Sequence[str]
) -> list[int | PrimaryKeyError]:
    """Apply updates in order, returning the matched row count or ``PrimaryKeyError`` for each."""
    results = []
    for update in updates:
        try:
            results.append(update_rows(table, update, key))
        except PrimaryKeyError as error:
            log.warning("update refused: %s", error)
            results.append(error)
    return results


def upsert_changes(
    table: StoredTable,
    change_log: DataFrame,
    key: Sequence[str],
    quarantine: StoredTable,
) -> None:
    """Idempotently merge a change log into the table, applying the latest statement per key."""
    run_together(
        table.spark,
        lambda: quarantine.replace(changes.get_invalid_changes(change_log, key)),
        lambda: table.replace(changes.upsert(table.read(), change_log, key)),
    )


def replay_changes(
    base_df: DataFrame,
    change_log: DataFrame,
    key: Sequence[str],
    output_table: StoredTable,
    outcomes_table: StoredTable,
) -> None:
    """Replay a change log in order, enforcing the primary key and recording each outcome."""
    outcomes_table.replace(changes.compute_statement_outcomes(base_df, change_log, key))
    output_table.replace(changes.apply_outcomes(base_df, outcomes_table.read(), key))
