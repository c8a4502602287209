"""Apply inserts, deletes and change logs to a keyed table.

A change log has a ``change_id`` that defines the statement order, a ``verb``, and the columns of
the table. Rows with the same ``change_id`` are duplicate deliveries of one statement.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, max_by, struct, when

from seatledger.functions.text import ascii_upper, quote_identifier
from seatledger.operators.joins import lookup_join
from seatledger.operators.ordering import (
    RANGE_PARTITION_ID,
    materialize_range_partitions,
    with_preceding_aggregates,
    running_max,
    running_sum,
)
from seatledger.operators.profiling import has_null

INSERT = "INSERT"
DELETE = "DELETE"

INSERTED = "inserted"
DELETED = "deleted"
DUPLICATE_KEY = "duplicate key"
NO_SUCH_ROW = "no such row"
INVALID = "invalid"
NULL_KEY = "null key"
UNKNOWN_VERB = "unknown verb"


def has_verb(*verbs: str) -> Column:
    """Check whether a statement has one of the verbs, ignoring ASCII case. Never returns null."""
    return isnotnull("verb") & ascii_upper(col("verb")).isin(*verbs)


def _invalid_reason(key_cols: Sequence[str]) -> Column:
    return when(~has_verb(INSERT, DELETE), UNKNOWN_VERB).when(
        has_null(key_cols), NULL_KEY
    )


def get_valid_changes(change_log: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the inserts and deletes with no null key columns."""
    return change_log.filter(_invalid_reason(key_cols).isNull())


def get_invalid_changes(change_log: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the deduplicated invalid statements, each with a ``reason``."""
    return (
        change_log.withColumn("reason", _invalid_reason(key_cols))
        .filter("reason IS NOT NULL")
        .distinct()
    )


def get_latest_changes(changes: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the latest change for each key. A null ``change_id`` is treated as the oldest."""
    value_cols = [column for column in changes.columns if column not in key_cols]
    latest = max_by(struct(*value_cols), struct("change_id")).alias("latest")
    return changes.groupBy(*key_cols).agg(latest).select(*key_cols, "latest.*")


def upsert(
    table: DataFrame, change_log: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Merge the latest valid insert or delete for each key into the table."""
    latest = get_latest_changes(get_valid_changes(change_log, key_cols), key_cols)
    unchanged = table.join(latest, list(key_cols), "left_anti").select(table.columns)
    return unchanged.unionByName(latest.filter(has_verb(INSERT)).select(table.columns))


def delete_rows(table: DataFrame, condition: Column) -> DataFrame:
    """Delete rows that match the condition, keeping those where it is false or null."""
    return table.filter(~condition.eqNullSafe(True))


def update_rows(
    table: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update matching rows. The condition and assignments are evaluated on the original values."""
    if unknown_cols := assignments.keys() - set(table.columns):
        raise ValueError(f"there is no column {', '.join(sorted(unknown_cols))}")

    def build_update_expr(name: str) -> Column:
        new_value = assignments[name].cast(table.schema[name].dataType)
        return when(condition, new_value).otherwise(col(quote_identifier(name)))

    return table.withColumns({name: build_update_expr(name) for name in assignments})


def validate_inserts(
    table: DataFrame, inserts: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate inserts and add a rejection ``reason`` for null or duplicate keys.

    Among inserts of the same new key, the one with the lowest ``change_id`` is accepted.
    """
    first_inserts = (
        inserts.groupBy(*key_cols)
        .agg(F.min("change_id").alias("first_claim"))
        .join(table, list(key_cols), "left_anti")
    )
    is_duplicate = expr("change_id IS DISTINCT FROM first_claim")
    reason = when(has_null(key_cols), NULL_KEY).when(is_duplicate, DUPLICATE_KEY)
    return (
        lookup_join(inserts.distinct(), first_inserts, key_cols)
        .withColumn("reason", reason)
        .drop("first_claim")
    )


def compute_statement_outcomes(
    table: DataFrame, change_log: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return each distinct statement with its ``outcome`` when the log is replayed in order.

    Whether it succeeds or not, an insert leaves its key present and a delete leaves it absent. An
    outcome thus depends only on the previous statement for the key, or the table if there is none.
    """
    statements = materialize_range_partitions(
        change_log.distinct(), [*key_cols, "change_id"]
    )
    with_prior_state = with_preceding_aggregates(
        get_valid_changes(statements, key_cols).withColumn("inserts", has_verb(INSERT)),
        groups=key_cols,
        section=RANGE_PARTITION_ID,
        order=["change_id"],
        previous=running_max(struct("change_id", "inserts")),
    ).join(table.select(*key_cols, lit(True).alias("stored")), list(key_cols), "left")
    key_exists = expr("coalesce(previous.inserts, stored, false)")
    outcome = when(
        col("inserts"), when(key_exists, DUPLICATE_KEY).otherwise(INSERTED)
    ).otherwise(when(key_exists, DELETED).otherwise(NO_SUCH_ROW))
    invalid_statements = statements.filter(_invalid_reason(key_cols).isNotNull())
    return with_prior_state.select(
        *change_log.columns, outcome.alias("outcome")
    ).unionByName(
        invalid_statements.select(*change_log.columns, lit(INVALID).alias("outcome"))
    )


def apply_outcomes(
    table: DataFrame, outcomes: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Apply the statements that ``compute_statement_outcomes`` marked as successful."""
    return upsert(
        table, outcomes.filter(col("outcome").isin(INSERTED, DELETED)), key_cols
    )


def build_row_history(
    table: DataFrame, outcomes: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history with the changes and times that opened and closed each version.

    Accepted statements for a key alternate between insert and delete, so a statement's version
    number is the count of preceding deletes plus one. An existing table row is version 1.
    """
    accepted = outcomes.filter(col("outcome").isin(INSERTED, DELETED))
    is_delete = col("outcome") == DELETED
    versioned_changes = with_preceding_aggregates(
        materialize_range_partitions(accepted, [*key_cols, "change_id"]),
        groups=key_cols,
        section=RANGE_PARTITION_ID,
        order=["change_id"],
        closed=running_sum(is_delete.cast("int")),
    ).withColumn("version_no", expr("int(closed + 1)"))
    inserts = versioned_changes.filter(~is_delete).selectExpr(
        *table.columns,
        "version_no",
        "change_id AS opened_by",
        "issued_at AS valid_from",
    )
    deletes = versioned_changes.filter(is_delete).selectExpr(
        *key_cols, "version_no", "change_id AS closed_by", "issued_at AS valid_to"
    )
    versions = inserts.unionByName(table.withColumn("version_no", lit(1)), True)
    history = versions.join(deletes, [*key_cols, "version_no"], "left")
    return history.select(*inserts.columns, "closed_by", "valid_to")
