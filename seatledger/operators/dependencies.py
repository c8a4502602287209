"""Validate declared functional dependencies and normal forms against the data.

Null is treated as an ordinary value on both sides of a dependency.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    min_by,
    struct,
)

from seatledger.functions.literals import constant_array
from seatledger.functions.text import quote_identifiers, quote_identifier
from seatledger.operators.column_sets import (
    SET_NO,
    repartition_by_row_count,
    materialize_in_small_partitions,
    replicate_per_set,
    set_label,
    shared_key_columns,
    format_column_set,
    sum_per_set,
)
from seatledger.operators.frames import union_all
from seatledger.operators.joins import lookup_join
from seatledger.relations import (
    FULL,
    PARTIAL,
    TRANSITIVE,
    Dependency,
    Relation,
    group_by_determinant,
)

_EVIDENCE_COLUMNS = ("n_groups", "violating_groups", "redundant_rows", "holds")


def measure_dependencies(
    df: DataFrame, dependencies: Sequence[Dependency]
) -> DataFrame:
    """Compute each dependency's metrics over the rows whose ``SET_NO`` is its index in the list.

    Rows are counted per (determinant, dependent) pair first, so a hot determinant value is
    distributed by its dependent values and reaches the second aggregation as partial counts.
    """
    lhs = shared_key_columns(
        df, [dependency.lhs for dependency in dependencies], "_lhs"
    )
    rhs = shared_key_columns(
        df, [[dependency.rhs] for dependency in dependencies], "_rhs"
    )
    group_stats = (
        df.withColumns({**lhs, **rhs})
        .groupBy(SET_NO, *lhs, *rhs)
        .count()
        .groupBy(SET_NO, *lhs)
        .agg(
            count("*").alias("variants"),
            F.sum("count").alias("size"),
            F.max("count").alias("commonest"),
        )
    )
    totals = sum_per_set(
        group_stats,
        len(dependencies),
        n_groups=lit(1),
        violating_groups=expr("variants > 1"),
        redundant_rows=expr("size - variants"),
        rows_to_fix=expr("size - commonest"),
    )
    return totals.withColumns(
        {
            "lhs": set_label(
                [format_column_set(dependency.lhs) for dependency in dependencies]
            ),
            "rhs": set_label([dependency.rhs for dependency in dependencies]),
            "holds": expr("violating_groups = 0"),
        }
    )


def _measure_on_all_rows(
    df: DataFrame, dependencies: Sequence[Dependency]
) -> DataFrame:
    n_rows = df.count() if dependencies else 0
    replicated = replicate_per_set(
        repartition_by_row_count(df, n_rows), len(dependencies), n_rows
    )
    return materialize_in_small_partitions(
        measure_dependencies(replicated, dependencies), n_rows * len(dependencies)
    )


def validate_dependencies(
    df: DataFrame, dependencies: Sequence[Dependency]
) -> DataFrame:
    """Check each dependency, counting determinant groups, violating groups and redundant rows."""
    return _measure_on_all_rows(df, dependencies).select(
        "lhs", "rhs", *_EVIDENCE_COLUMNS
    )


def classify_dependencies(
    df: DataFrame,
    relation: Relation,
    kinds: Sequence[str] = (FULL, PARTIAL, TRANSITIVE),
) -> DataFrame:
    """Return the declared dependencies of non-key columns that match ``kinds``, with metrics."""
    selected = {
        dependency: kind
        for dependency, kind in relation.kinds().items()
        if kind in kinds
    }
    metrics = _measure_on_all_rows(df, list(selected))
    return metrics.select(
        "lhs",
        "rhs",
        set_label(list(selected.values())).alias("kind"),
        *_EVIDENCE_COLUMNS,
    )


def partial_dependencies(df: DataFrame, relation: Relation) -> DataFrame:
    """Return the declared dependencies of non-key columns on part of a key, with metrics."""
    return classify_dependencies(df, relation, [PARTIAL]).drop("kind")


def evaluate_normal_forms(classified: DataFrame) -> DataFrame:
    """Summarize the output of ``classify_dependencies`` as one row each for 2NF and 3NF.

    ``ok`` is based only on the declared dependencies. ``confirmed_violations`` counts the violating
    dependencies that also hold in the data.
    """
    violation_conditions = {"2NF": f"kind = '{PARTIAL}'", "3NF": f"kind != '{FULL}'"}
    results_sql = ", ".join(
        f"""struct(
            '{form}' AS normal_form,
            count_if({condition}) = 0 AS ok,
            count_if({condition}) AS declared_violations,
            count_if({condition} AND holds) AS confirmed_violations)"""
        for form, condition in violation_conditions.items()
    )
    return classified.agg(expr(f"array({results_sql}) AS verdicts")).select(
        inline("verdicts")
    )


def higher_normal_forms(df: DataFrame, relation: Relation) -> DataFrame:
    """Check a table for 2NF and 3NF, whether or not it satisfies 1NF."""
    return evaluate_normal_forms(
        classify_dependencies(df, relation, [PARTIAL, TRANSITIVE])
    )


def find_violating_rows(
    df: DataFrame, dependencies: Sequence[Dependency], order: str
) -> DataFrame:
    """Return, per dependency, the rows that conflict with their determinant group's first row.

    These are the values that a decomposition would lose. Rows with a null determinant are skipped.
    """
    order_column = quote_identifier(order)

    def find_violations(lhs: Sequence[str], dependents: Sequence[str]) -> DataFrame:
        values = struct(*quote_identifiers(dependents))
        conflicts = (
            df.groupBy(quote_identifiers(lhs))
            .agg(
                F.min(order_column).alias("_first_position"),
                min_by(values, order_column).alias("_first"),
                (F.min(values) != F.max(values)).alias("_in_conflict"),
            )
            .filter("_in_conflict")
        )
        matches_first = array(
            *(expr(f"{c} <=> _first.{c}") for c in quote_identifiers(dependents))
        )
        matches_by_column = map_from_arrays(
            constant_array(dependents, "string"), matches_first
        )
        return (
            lookup_join(df, conflicts, lhs, "inner")
            .select(
                order_column,
                "_first_position",
                explode(matches_by_column).alias("rhs", "_agrees"),
            )
            .filter("NOT _agrees")
            .select(
                order_column,
                lit(format_column_set(lhs)).alias("lhs"),
                "rhs",
                col("_first_position").alias(f"first_{order}"),
            )
        )

    return union_all(
        find_violations(*group) for group in group_by_determinant(dependencies).items()
    )
