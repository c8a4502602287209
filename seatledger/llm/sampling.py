"""Bounded-size sampling for model training."""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, floor, log2, shiftrightunsigned, xxhash64

from seatledger.operators.frames import from_records

_LEVELS_PER_DOUBLING = 16


def hash_to_uniform(*columns: str) -> Column:
    """Hash the columns to a deterministic uniform value in (0, 1]."""
    return (shiftrightunsigned(xxhash64(*columns), 11) + 1) / 2.0**53


def approx_bottom_k_per_group(
    df: DataFrame, group_col: str, priority: Column, limit: int
) -> DataFrame:
    """Return close to ``limit`` rows with low ``priority`` per group, and never more.

    ``group_col`` must be a string column and ``priority`` must be positive. Rows are counted by
    log-scale priority level, and the levels that fit within the limit are kept. No input rows are
    shuffled, and only a few hundred counts per group are collected.
    """
    rows = df.withColumn("level", floor(log2(priority) * _LEVELS_PER_DOUBLING))
    selected_counts, selected_levels = Counter(), []
    for group, level, count in sorted(
        rows.groupBy(group_col, "level").count().collect()
    ):
        if selected_counts[group] + count <= limit:
            selected_counts[group] += count
            selected_levels.append({group_col: group, "level": level})
    levels_df = from_records(
        df.sparkSession, selected_levels, f"{group_col} string, level long"
    )
    return rows.join(broadcast(levels_df), [group_col, "level"]).select(df.columns)
