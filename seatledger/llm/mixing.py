"""Data mixing for a curriculum whose source weights change over training.

A source's schedule is a piecewise linear weight function with evenly spaced knots from the start of
training (0) to the end (1). Its total integral determines the source's share of the budget, and its
integral up to a training position gives the cumulative demand at that point. Each document is
placed where that demand reaches the document's midpoint in the source's shuffled order.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    ceil,
    coalesce,
    col,
    element_at,
    expr,
    get,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from seatledger.functions.literals import constant_array
from seatledger.llm.frames import hash_range_bucket, text_or_empty, row_as_struct
from seatledger.operators.frames import from_records
from seatledger.operators.joins import lookup_join
from seatledger.operators.ordering import with_global_row_number
from seatledger.sources.scratch import materialize

Schedule = Sequence[float]
Scheduler = Callable[[DataFrame], DataFrame]


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Null text has zero words."""
    return regexp_count(text_or_empty(), lit(r"\S+")).cast("long")


def _schedule_knots(schedule: Schedule) -> list[float]:
    if not schedule or not all(0 <= weight < float("inf") for weight in schedule):
        raise ValueError(
            "a schedule needs one or more finite weights, none of them negative"
        )
    return [float(weight) for weight in schedule] * (2 if len(schedule) == 1 else 1)


def schedules_by_name(schedules: Mapping[str | None, Schedule]) -> Scheduler:
    """Assign schedules by source name. Unlisted sources are excluded from the mix."""
    records = [
        {"source": name, "schedule": _schedule_knots(knots)}
        for name, knots in schedules.items()
    ]

    def with_schedule(sources: DataFrame) -> DataFrame:
        schedules_df = from_records(
            sources.sparkSession, records, "source string, schedule array<double>"
        )
        zero_schedule = array(lit(0.0), lit(0.0))
        joined = lookup_join(sources, schedules_df, ["source"], nulls_match=True)
        return joined.withColumn("schedule", coalesce("schedule", zero_schedule))

    return with_schedule


def schedules_round_robin(*schedules: Schedule) -> Scheduler:
    """Assign schedules round-robin to sources sorted by code point, with the null source last."""
    cycle = [_schedule_knots(schedule) for schedule in schedules]

    def with_schedule(sources: DataFrame) -> DataFrame:
        ranked = with_global_row_number(
            sources, [col("source").asc_nulls_last()], "rank"
        )
        schedule_index = (col("rank") % len(cycle)).cast("int")
        return ranked.withColumn(
            "schedule", get(constant_array(cycle, "array<double>"), schedule_index)
        )

    return with_schedule


def _cumulative_integrals(schedule: Column) -> Column:
    """Return the cumulative integral of a schedule at each knot, using the trapezoidal rule."""
    num_segments = F.size(schedule) - 1
    areas = zip_with(
        F.slice(schedule, 1, num_segments),
        F.slice(schedule, 2, num_segments),
        lambda a, b: (a + b) / 2 / num_segments,
    )
    initial = constant_array([0.0], "double")
    return aggregate(
        areas, initial, lambda acc, area: array_append(acc, element_at(acc, -1) + area)
    )


def _invert_integral(demand: Column) -> Column:
    """Return the training position where the integral of the row's schedule reaches ``demand``."""
    num_segments = F.size("schedule") - 1
    num_knots_below = F.size(F.filter("integrals", lambda integral: integral < demand))
    segment = greatest(least(num_knots_below, num_segments) - 1, lit(0))
    area = (demand - get("integrals", segment)) * num_segments
    height = get("schedule", segment)
    slope = get("schedule", segment + 1) - height
    # Solve height * x + slope * x**2 / 2 = area, in a form that also holds when the slope is zero.
    sqrt_discriminant = sqrt(greatest(height**2 + 2 * slope * area, lit(0.0)))
    fraction = coalesce(try_divide(2 * area, height + sqrt_discriminant), lit(0.0))
    return least((segment + fraction) / num_segments, lit(1.0))


def _with_target_sizes(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` by allocating the budget by weight, redistributing excess from capped sources."""
    limit = col("source_size") * float(max_epochs)
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = (weight > 0) & (weight * scale >= limit)
        remaining_budget = F.sum("source_size") * float(budget) - zeroifnull(
            F.sum(when(is_capped, limit))
        )
        (next_scale,) = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()
        if next_scale is None or next_scale <= scale * (1 + 1e-12):
            return sources.withColumn("target", least(limit, weight * scale))
        scale = next_scale


def plan_mix(
    docs: DataFrame,
    scheduler: Scheduler,
    size: Column,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return the sampling plan: ``row``, ``size``, ``source_size``, ``target`` and ``positions``.

    ``row`` is the input row as a struct, and ``positions`` lists the training position of each
    copy, in order. The sources share ``budget`` times the total size, each capped at ``max_epochs``
    times its own size. Documents are never split, so a source misses its target by at most half a
    document. Null is treated as a regular source. Rows with zero or null size are not sampled, and
    duplicate rows count as separate documents. Sampling depends only on the seed, ids and sizes.
    Other columns may have any name, and empty input returns no rows.

    Each source is split into hash range buckets, so the running total of a large source is spread
    across many tasks. Only one scalar at a time is collected to the driver.
    """
    rows = docs.select(
        row_as_struct(docs),
        col("source").cast("string"),
        greatest(size.cast("long"), lit(0)).alias("size"),
        xxhash64(col("doc_id").cast("long"), lit(seed)).alias("ticket"),
    )
    bucket = struct("source", hash_range_bucket(rows, "ticket").alias("number"))
    rows = rows.withColumn("section", bucket).drop("source")

    totals = materialize(rows.groupBy("section").agg(F.sum("size").alias("total")))
    totals = totals.withColumn("source", col("section.source"))
    sources = scheduler(
        totals.groupBy("source").agg(F.sum("total").alias("source_size"))
    )
    sources = sources.withColumn("integrals", _cumulative_integrals(col("schedule")))
    sources = sources.withColumn("weight", element_at("integrals", -1))
    sources = _with_target_sizes(sources, budget, max_epochs)

    source_window = Window.partitionBy("source").orderBy("section.number")
    bucket_offsets = totals.withColumn(
        "inherited", F.sum("total").over(source_window) - col("total")
    )
    bucket_offsets = lookup_join(bucket_offsets, sources, ["source"], nulls_match=True)
    bucket_window = Window.partitionBy("section").orderBy("ticket", "size")
    running_total = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_midpoints = rows.join(bucket_offsets, "section", "left").withColumn(
        "middle", col("inherited") + running_total - col("size") / 2
    )
    epochs = ceil((col("target") - col("middle")) / col("source_size"))
    num_copies = when(col("size") > 0, epochs).otherwise(0).cast("int")
    demands = transform(
        array_repeat("middle", num_copies),
        lambda midpoint, epoch: (midpoint + epoch * col("source_size"))
        * expr("weight / target"),
    )
    positions = transform(demands, _invert_integral).alias("positions")
    return with_midpoints.select("row", "size", "source_size", "target", positions)


def build_curriculum(plan: DataFrame) -> DataFrame:
    """Explode a plan into one row per sampled copy, globally sorted into training order.

    Returns ``epoch`` (zero-based), ``position`` (0 to 1) and the input row as the ``row`` struct.
    Ties on position are broken by ``doc_id``.
    """
    copies = plan.select(posexplode("positions").alias("epoch", "position"), "row")
    return copies.orderBy("position", "row.doc_id")
