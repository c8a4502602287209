"""Repair functional dependency violations by majority vote."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bitwise_not,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    max_by,
    size,
    struct,
    when,
)

from seatledger.functions.text import quote_identifiers, quote_identifier
from seatledger.operators.joins import lookup_join
from seatledger.relations import Dependency, group_by_determinant
from seatledger.sources.scratch import materialize

_CHANGES_TYPE = (
    "array<struct<column_name: string, old_value: string, new_value: string>>"
)


class RepairResult(NamedTuple):
    """All ``rows`` with a ``cells_changed`` count, and a log of old and new values as strings."""

    rows: DataFrame
    changed_cells: DataFrame


def _compute_majority_values(
    df: DataFrame, lhs: Sequence[str], rhs: Sequence[str], order_column: str
) -> DataFrame:
    """Return the most frequent values for groups with conflicts. There are usually few of these."""
    determinants = quote_identifiers(lhs)
    dependents = quote_identifiers(rhs)
    support = struct(
        count("*"), bitwise_not(F.min(quote_identifier(order_column)))
    ).alias("_support")
    grouping_sets = [[*determinants, dependent] for dependent in dependents]
    value_counts = df.groupingSets(grouping_sets, *determinants, *dependents).agg(
        support
    )
    mode_exprs = (
        max_by(value, when(isnotnull(value), col("_support"))).alias(f"_new_{name}")
        for name, value in zip(rhs, dependents)
    )
    modes = value_counts.groupBy(determinants).agg(
        count("*").alias("_variants"), *mode_exprs
    )
    return materialize(modes.filter(col("_variants") > len(rhs)).drop("_variants"))


def repair_dependencies(
    df: DataFrame, dependencies: Sequence[Dependency], order_column: str
) -> RepairResult:
    """Set each dependent column to the most frequent non-null value in its determinant group.

    Ties are broken by the lowest value of the integer ``order_column``. Rows with a null in a
    determinant keep their values for its dependents. Every dependency is evaluated against the
    original input, so a column may be the dependent of only one.
    """
    target_columns = [rhs for _, rhs in dict.fromkeys(dependencies)]
    if len(set(target_columns)) < len(target_columns):
        raise ValueError("a column can be repaired by only one dependency at a time")
    joined = df
    for lhs, rhs in group_by_determinant(dependencies).items():
        joined = lookup_join(
            joined, _compute_majority_values(df, lhs, rhs, order_column), lhs
        )
    new_values = {
        name: coalesce(quote_identifier(f"_new_{name}"), quote_identifier(name))
        for name in target_columns
    }

    def build_change_record(name: str) -> Column:
        old_value = col(quote_identifier(name))
        record = struct(
            lit(name), old_value.cast("string"), new_values[name].cast("string")
        )
        return when(~old_value.eqNullSafe(new_values[name]), record)

    changes = array_compact(
        array(*map(build_change_record, target_columns)).cast(_CHANGES_TYPE)
    )
    repaired = joined.withColumns({**new_values, "cells_changed": size(changes)})
    return RepairResult(
        repaired.select(*quote_identifiers(df.columns), "cells_changed"),
        joined.select(quote_identifier(order_column), inline(changes)),
    )
