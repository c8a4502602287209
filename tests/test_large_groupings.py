"""Tests for grouping by many column sets, with the per-task limit lowered to a few hundred groups."""

import pytest
from pyspark.sql.functions import spark_partition_id

from seatledger.operators import column_sets, dependencies, discovery, profiling
from seatledger.relations import Relation
from tests.helpers import run_with_task_counts

ROWS = 6_000
RELATION = Relation.declare(("a", "b"), {"a": ("c", "d"), "b": "d", "c": "d"})


@pytest.fixture
def large(spark, monkeypatch, many_partitions):
    """Return a DataFrame with more rows than the per-task group limit times the core count."""
    groups_per_task = ROWS // (2 * spark.sparkContext.defaultParallelism)
    monkeypatch.setattr(column_sets, "_GROUPS_PER_TASK", groups_per_task, raising=False)
    return spark.range(0, ROWS, 1, 2).selectExpr(
        "id AS a",
        "id div 2 AS b",
        "string(nullif(id div 3, 0)) AS c",
        "id div 3 % 7 AS d",
    )


def run_audit_in_many_tasks(df, audit, *args):
    """Run an audit, assert it uses more tasks than a small table would, and return sorted rows."""
    spark = df.sparkSession
    original_conf = spark.conf.getAll
    rows, task_counts = run_with_task_counts(spark, lambda: audit(df, *args).collect())
    assert max(task_counts) > 4 * spark.sparkContext.defaultParallelism
    assert spark.conf.getAll == original_conf
    return sorted(rows)


def test_dependency_validation_scales_task_count(large):
    assert run_audit_in_many_tasks(
        large, dependencies.validate_dependencies, RELATION.dependencies
    ) == [
        ("a", "c", 6000, 0, 0, True),
        ("a", "d", 6000, 0, 0, True),
        ("b", "d", 3000, 1000, 2000, False),
        ("c", "d", 2000, 0, 4000, True),
    ]


def test_superkey_check_scales_task_count(large):
    assert run_audit_in_many_tasks(
        large, profiling.superkey_check, [["a"], ["b", "c"], ["d"]]
    ) == [
        ("a", 6000, 6000, True),
        ("b,c", 6000, 4000, False),
        ("d", 6000, 7, False),
    ]


def test_partial_dependency_check_scales_task_count(large):
    assert run_audit_in_many_tasks(
        large, dependencies.partial_dependencies, RELATION
    ) == [
        ("a", "c", 6000, 0, 0, True),
        ("a", "d", 6000, 0, 0, True),
        ("b", "d", 3000, 1000, 2000, False),
    ]


def test_dependency_classification_scales_task_count(large):
    assert run_audit_in_many_tasks(
        large, dependencies.classify_dependencies, RELATION
    ) == [
        ("a", "c", "partial", 6000, 0, 0, True),
        ("a", "d", "partial", 6000, 0, 0, True),
        ("b", "d", "partial", 3000, 1000, 2000, False),
        ("c", "d", "transitive", 2000, 0, 4000, True),
    ]


def test_dependency_discovery_scales_task_count(large):
    result = run_audit_in_many_tasks(large, discovery.discover_dependencies)
    assert result == [
        ("a", "b", 1),
        ("a", "c", 1),
        ("a", "d", 1),
        ("b,d", "c", 2),
        ("c", "d", 1),
    ]


def test_finds_rare_counterexample_among_common_violations(spark):
    df = spark.range(ROWS).selectExpr(
        "id div 2 AS a", "id AS b", "id = 77 AS c", "id div 4 AS d"
    )
    table = discovery.FingerprintedTable(df)
    candidate = discovery.Claim(table.mask("a"), table.mask("bcd"), is_key=True)
    pruned = candidate.despite(table.refute([candidate], groups=4))
    assert (table.names(pruned.rhs), pruned.is_key) == (("d",), False)


@pytest.mark.parametrize("rows_per_core", [1_000, 3_000])
def test_partition_size_stays_bounded_as_table_grows(spark, monkeypatch, rows_per_core):
    groups_per_task = 500
    n_rows = rows_per_core * spark.sparkContext.defaultParallelism
    original_measure = dependencies.measure_dependencies
    partition_sizes = []

    def measure_spy(input_df, declared):
        partition_sizes.extend(
            size for _, size in input_df.groupBy(spark_partition_id()).count().collect()
        )
        return original_measure(input_df, declared)

    monkeypatch.setattr(column_sets, "_GROUPS_PER_TASK", groups_per_task)
    monkeypatch.setattr(dependencies, "measure_dependencies", measure_spy)
    df = spark.range(n_rows).selectExpr(
        "id AS a", "nullif(id div 2, 0) AS b", "id div 4 AS c"
    )
    result = dependencies.classify_dependencies(df, Relation.declare("a", {"b": "c"}))
    assert result.collect() == [
        ("b", "c", "transitive", n_rows // 2, 0, n_rows // 2, True)
    ]
    assert sum(partition_sizes) == n_rows
    assert max(partition_sizes) < 1.1 * groups_per_task
