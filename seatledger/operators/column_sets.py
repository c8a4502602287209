"""Group by multiple column sets in one scan and one shuffle.

``GROUPING SETS`` does this too, but pads every key to the combined width of all sets. Here the
sets share key columns of the same type, so a key is only about as wide as the largest set.

The group count may approach the row count for every set, and a task holds its groups in memory.
Large tables are therefore scanned in small partitions, a few sets at a time, and the shuffle
output is also read in small partitions.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, get, lit

from seatledger.functions.literals import constant_array
from seatledger.functions.text import quote_identifier
from seatledger.operators.frames import ensure_parallelism, union_all
from seatledger.sources.scratch import materialize_with_settings

SET_NO = "_set_no"

_GROUPS_PER_TASK = 1_000_000
# Groups take 10 to 20 times as much space in a hash table as in shuffle data.
_SHUFFLE_PARTITION_SIZE = "8m"

ColumnSets = Sequence[Sequence[str]]


def _max_concurrent_groups(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism * _GROUPS_PER_TASK


def _explode_set_numbers(set_nos: Sequence[int]) -> Column:
    """Generate one row per set number. A single set uses a literal to enable column pruning."""
    return (
        lit(set_nos[0])
        if len(set_nos) == 1
        else explode(constant_array(set_nos, "int"))
    )


def repartition_by_row_count(df: DataFrame, n_rows: int) -> DataFrame:
    """Like ``ensure_parallelism``, but size partitions so one group per row fits in task memory.

    Scans are split by bytes, and a well-compressed split may hold tens of millions of rows.
    """
    if n_rows <= _max_concurrent_groups(df):
        return ensure_parallelism(df)
    n_partitions = -(-n_rows // _GROUPS_PER_TASK)
    return (
        df
        if df.rdd.getNumPartitions() >= n_partitions
        else df.repartition(n_partitions)
    )


def replicate_per_set(df: DataFrame, n_sets: int, n_rows: int = 0) -> DataFrame:
    """Replicate each row ``n_sets`` times, with the set number in ``SET_NO``.

    As ``n_rows`` grows, each task handles fewer sets, down to a minimum of one.
    """
    if not n_sets:
        return df.limit(0).withColumn(SET_NO, lit(0))
    sets_per_scan = max(_max_concurrent_groups(df) // n_rows, 1) if n_rows else n_sets
    batches = batched(range(n_sets), sets_per_scan)
    return union_all(
        df.select("*", _explode_set_numbers(set_nos).alias(SET_NO))
        for set_nos in batches
    )


def materialize_in_small_partitions(df: DataFrame, max_groups: int) -> DataFrame:
    """Materialize ``df`` with small shuffle partitions if it may aggregate very many groups."""
    if max_groups <= _max_concurrent_groups(df):
        return df
    current_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    settings = {
        "spark.sql.shuffle.partitions": max(
            current_partitions, max_groups // _GROUPS_PER_TASK + 1
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _SHUFFLE_PARTITION_SIZE,
    }
    return materialize_with_settings(df, settings)


def shared_key_columns(
    df: DataFrame, column_sets: ColumnSets, prefix: str = "_key"
) -> dict[str, Column]:
    """Build key columns holding the values of the set selected by ``SET_NO``, preserving types."""
    slots = defaultdict(lambda: defaultdict(list))
    for set_no, columns in enumerate(column_sets):
        type_counts = Counter()
        for column in columns:
            data_type = df.schema[column].dataType
            slots[data_type, type_counts[data_type]][column].append(str(set_no))
            type_counts[data_type] += 1

    def build_case_expr(sets_by_column: dict[str, list[str]]) -> Column:
        branches = (
            f"WHEN {SET_NO} IN ({', '.join(set_nos)}) THEN {quote_identifier(column)}"
            for column, set_nos in sets_by_column.items()
        )
        return expr(f"CASE {' '.join(branches)} END")

    return {
        f"{prefix}_{i}": build_case_expr(slot) for i, slot in enumerate(slots.values())
    }


def sum_per_set(groups: DataFrame, n_sets: int, **measures: Column) -> DataFrame:
    """Sum each measure per ``SET_NO``, returning zeros for sets with no groups."""
    values = groups.select(
        SET_NO, *(m.cast("bigint").alias(name) for name, m in measures.items())
    )
    zeros = groups.sparkSession.range(0, n_sets, 1, 1).selectExpr(
        f"int(id) AS {SET_NO}", *(f"0L AS {name}" for name in measures)
    )
    return (
        values.union(zeros)
        .groupBy(SET_NO)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def set_label(labels: Sequence[str]) -> Column:
    """Return the label at index ``SET_NO``."""
    return get(constant_array(labels, "string"), SET_NO)


def format_column_set(columns: Sequence[str]) -> str:
    """Format a column set as the comma-separated string used in results."""
    return ",".join(columns)
