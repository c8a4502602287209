"""Streaming upserts into keyed tables from late, duplicate or out-of-order rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by, struct

from seatledger.operators.changes import (
    DELETE,
    has_verb,
    get_invalid_changes,
    get_latest_changes,
    get_valid_changes,
)
from seatledger.sources.tables import AppendOnlyTable, MergeOnReadTable
from seatledger.streaming.jobs import StreamJob, combine_writers


class CdcTable(MergeOnReadTable):
    """A table that retains the latest change per key, so a stale change cannot overwrite it."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        super().__init__(
            spark, path, key, lambda history: get_latest_changes(history, key)
        )

    def read(self) -> DataFrame:
        return super().read().filter("NOT is_deleted").drop("change_id", "is_deleted")


def apply_changes(
    snapshot: DataFrame, change_log: DataFrame, key: Sequence[str], output: str
) -> StreamJob:
    """Apply a CDC stream to a copy of ``snapshot``, keeping the last change issued for each key."""
    table = CdcTable(snapshot.sparkSession, f"{output}/table", key)
    quarantine = AppendOnlyTable(snapshot.sparkSession, f"{output}/quarantine")
    if not table.exists():
        table.replace(
            snapshot.selectExpr("*", "bigint(NULL) AS change_id", "false AS is_deleted")
        )

    def merge_valid(batch: DataFrame, tag: str) -> None:
        changes = get_valid_changes(batch, key).select(
            *snapshot.columns, "change_id", has_verb(DELETE).alias("is_deleted")
        )
        table.merge(get_latest_changes(changes, key).select(changes.columns), tag)

    def quarantine_invalid(batch: DataFrame, tag: str) -> None:
        quarantine.append(get_invalid_changes(batch, key), tag)

    return StreamJob(
        change_log, output, table, combine_writers(merge_valid, quarantine_invalid)
    )


def upsert_first_lines(
    lines: DataFrame,
    key: Sequence[str],
    value_cols: Sequence[str],
    order_col: str,
    output: str,
) -> StreamJob:
    """Maintain a normalized table of the ``value_cols`` in each key's first line by ``order_col``.

    ``n_lines`` counts the lines per key, and ``has_conflict`` flags keys whose values differ.
    """
    values = struct(*value_cols)

    def combine(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*key)
            .agg(
                min_by(values, order_col).alias("first"),
                F.sum("n_lines").alias("n_lines"),
                (F.max("has_conflict") | (F.min(values) != F.max(values))).alias(
                    "has_conflict"
                ),
                F.min(order_col).alias(order_col),
            )
            .select(*key, "first.*", "n_lines", "has_conflict", order_col)
        )

    table = MergeOnReadTable(lines.sparkSession, f"{output}/table", key, combine)
    keyed_lines = lines.dropna(subset=list(key)).selectExpr(
        *key, *value_cols, order_col, "1L AS n_lines", "false AS has_conflict"
    )
    return StreamJob(
        keyed_lines, output, table, lambda batch, tag: table.merge(combine(batch), tag)
    )
