"""Approximate aggregations using mergeable, bounded-size sketches."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
    xxhash64,
)

from seatledger.functions.temporal import seconds_between
from seatledger.functions.text import fingerprint, quote_identifier
from seatledger.operators.profiling import aggregate_per_column
from seatledger.schemas import FLIGHT_KEY, ROUTE_KEY, TRAVELLER_COLUMNS

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000
_MERGE_FAN_IN = 1_000


def _group_for_partial_merge(df: DataFrame) -> GroupedData:
    """Group partitions for a partial merge, so that no single task receives every sketch."""
    return df.withColumn(
        "_share", expr(f"spark_partition_id() div {_MERGE_FAN_IN}")
    ).groupBy("_share")


def estimate_route_travellers(requests: DataFrame) -> DataFrame:
    """Return the exact request count and approximate distinct traveller count per route."""
    traveller_sketch = hll_sketch_agg(xxhash64(*TRAVELLER_COLUMNS), _HLL_LG_CONFIG_K)
    return (
        requests.dropna(subset=[*ROUTE_KEY, *TRAVELLER_COLUMNS])
        .groupBy(*ROUTE_KEY)
        .agg(
            count("*").alias("requests"),
            hll_sketch_estimate(traveller_sketch).alias("travellers"),
        )
    )


def estimate_column_cardinality(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count, in one scan."""
    partial_aggs, struct_exprs = [], []
    for i, field in enumerate(df.schema):
        hashes = when(isnotnull(quote_identifier(field.name)), fingerprint(field))
        partial_aggs += [
            count(quote_identifier(field.name)).alias(f"_filled_{i}"),
            hll_sketch_agg(hashes, _HLL_LG_CONFIG_K).alias(f"_sketch_{i}"),
        ]
        struct_exprs.append(f"""struct(
                coalesce(sum(_filled_{i}), 0) AS filled_rows,
                hll_sketch_estimate(hll_union_agg(_sketch_{i})) AS distinct_values)""")
    return aggregate_per_column(
        _group_for_partial_merge(df).agg(*partial_aggs),
        dict(zip(df.columns, struct_exprs)),
    )


def estimate_check_in_lead_quantiles(
    check_in: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of check-in lead time (seconds before travel) for each class."""
    lead_seconds = seconds_between(col("check_in_date"), col("travel_date"))
    quantiles = percentile_approx(
        lead_seconds, [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    by_percentile = map_from_arrays(lit(list(percentiles)), "quantiles")
    return (
        check_in.dropna(subset=["travel_date", "check_in_date"])
        .groupBy("class")
        .agg(count("*").alias("n_rows"), quantiles.alias("quantiles"))
        .select("*", explode(by_percentile).alias("pct", "lead_seconds"))
        .select("class", "pct", "n_rows", "lead_seconds")
    )


def find_heavy_hitter_flights(bookings: DataFrame, share: float = 0.002) -> DataFrame:
    """Find the flights that account for at least ``share`` of all bookings, in one scan.

    The frequent-items sketch has no false negatives. It overestimates a flight's share by less
    than ``share / 5``, so a flight just below the threshold may also be returned.
    """
    flight_key_expr = f"to_json(struct({', '.join(FLIGHT_KEY)}))"
    max_tracked = ceil(20 / share)
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {ceil(2 / share)})"
    partial_sketches = _group_for_partial_merge(bookings).agg(
        expr(f"approx_top_k_accumulate({flight_key_expr}, {max_tracked}) AS sketch"),
        expr("count(*) AS n"),
    )
    # Group by a constant, because an ungrouped merge fails on a partition with no sketches.
    return (
        partial_sketches.groupBy(lit("all"))
        .agg(expr(f"{top_k_expr} AS leaders"), F.sum("n").alias("total"))
        .select("total", inline("leaders"))
        .filter(col("count") / col("total") >= share)
        .select(
            from_json("item", bookings.select(*FLIGHT_KEY).schema).alias("flight"),
            "count",
        )
        .selectExpr("flight.*", "count AS bookings")
    )
