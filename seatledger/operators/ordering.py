"""Order-dependent operators that avoid moving a whole table or skewed group into one task."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from seatledger.functions.literals import constant_array
from seatledger.functions.text import quote_identifiers
from seatledger.sources.scratch import materialize

RANGE_PARTITION_ID = "_slice"
_SERIAL_ID = "_serial"

SortOrder = Sequence[Column | str]


def _range_partition(df: DataFrame, order: SortOrder) -> DataFrame:
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return sorted_df.withColumn(RANGE_PARTITION_ID, spark_partition_id())


def materialize_range_partitions(df: DataFrame, order: SortOrder) -> DataFrame:
    """Split rows into roughly equal range partitions by ``order`` and add ``RANGE_PARTITION_ID``.

    Range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    return materialize(_range_partition(df, order))


def with_global_row_number(
    df: DataFrame, order: SortOrder, output_col: str
) -> DataFrame:
    """Add a consecutive, zero-based row number following the global sort order.

    Rows are numbered within each range partition. Only one summary row per partition is
    collected to the driver, to compute the partition offsets.
    """
    partitioned = materialize(
        _range_partition(df, order).withColumn(
            _SERIAL_ID, monotonically_increasing_id()
        )
    )
    partition_stats = sorted(
        partitioned.groupBy(RANGE_PARTITION_ID)
        .agg(F.min(_SERIAL_ID), count("*"))
        .collect()
    )
    offsets = [0] * (
        partition_stats[-1][RANGE_PARTITION_ID] + 1 if partition_stats else 0
    )
    start = 0
    for partition_id, min_serial_id, row_count in partition_stats:
        offsets[partition_id] = start - min_serial_id
        start += row_count
    row_number = col(_SERIAL_ID) + get(
        constant_array(offsets, "bigint"), RANGE_PARTITION_ID
    )
    return partitioned.withColumn(output_col, row_number).drop(
        RANGE_PARTITION_ID, _SERIAL_ID
    )


class RunningAggregate(NamedTuple):
    """An aggregate over ``value`` and a function that combines two partial results."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[str, str], Column]


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def with_preceding_aggregates(
    df: DataFrame,
    groups: Sequence[str],
    section: str,
    order: SortOrder,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group, excluding the current row.

    A plain window would sort a whole group in one task. Instead, each group is split into buckets
    by the ``section`` column, which must be non-decreasing along ``order``. One window runs within
    each bucket, and a second over the bucket totals supplies the carry-over from earlier buckets.
    The ``groups`` and ``section`` columns must not be null.
    """
    bucket_key = [*groups, section]
    preceding_frame = (Window.unboundedPreceding, -1)
    within_bucket = (
        Window.partitionBy(*bucket_key).orderBy(*order).rowsBetween(*preceding_frame)
    )
    across_buckets = (
        Window.partitionBy(*groups).orderBy(section).rowsBetween(*preceding_frame)
    )
    carry_cols = {name: f"_inherited_{name}" for name in aggregates}

    totals = df.groupBy(bucket_key).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    carry_over = totals.select(
        *bucket_key,
        *(
            agg.aggregate(name).over(across_buckets).alias(carry_cols[name])
            for name, agg in aggregates.items()
        ),
    ).dropna(how="all", subset=list(carry_cols.values()))
    return (
        df.withColumns(
            {
                name: agg.aggregate(agg.value).over(within_bucket)
                for name, agg in aggregates.items()
            }
        )
        .join(carry_over, bucket_key, "left")
        .withColumns(
            {
                name: agg.combine(name, carry_cols[name])
                for name, agg in aggregates.items()
            }
        )
        .drop(*carry_cols.values())
    )


def top_n_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: SortOrder,
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a one-based rank in ``rank_col``.

    Up to its window group limit threshold, Spark also applies the limit before the shuffle, so
    each task emits at most ``n`` rows of a skewed group. For larger ``n``, pre-filter explicitly.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )

    def rank_and_limit(input_df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return input_df.withColumn(rank_col, rank).filter(col(rank_col) <= n)

    if n >= threshold:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        df = rank_and_limit(
            df,
            *groups,
            pmod(xxhash64(*quote_identifiers(df.columns)), lit(parallelism)),
        )
    return rank_and_limit(df, *groups)


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], copies: str | None = None
) -> DataFrame:
    """Keep the first row per key by ``order``. ``copies`` names an optional row count column."""
    non_key_cols = quote_identifiers(
        column for column in df.columns if column not in key
    )
    count_exprs = [count("*").alias(copies)] if copies else []
    first_row = min_by(struct(*non_key_cols), struct(*quote_identifiers(order))).alias(
        "_first"
    )
    # The aggregation is sort-based, which is fast only with a high-cardinality leading column.
    hash_prefix = [xxhash64(*quote_identifiers(key))] if len(key) > 1 else []
    deduplicated = (
        df.groupBy(*hash_prefix, *quote_identifiers(key))
        .agg(first_row, *count_exprs)
        .select("*", "_first.*")
    )
    return deduplicated.select(
        quote_identifiers([*df.columns, copies] if copies else df.columns)
    )


def top_k(df: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1 in ``place``. Each task emits at most ``k`` rows."""
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(rank.alias("place"), "*")


def preview(df: DataFrame, n: int = 5, order: SortOrder = ()) -> DataFrame:
    """Return the first ``n`` rows by ``order``, or ``n`` arbitrary rows if no order is given."""
    return (df.orderBy(*order) if order else df).limit(n)
