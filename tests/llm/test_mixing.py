import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from seatledger.llm import queries, recipes
from seatledger.llm.mixing import (
    build_curriculum,
    plan_mix,
    schedules_by_name,
    word_count,
)
from tests.helpers import collect_records
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, documents


def expected_capped_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)}
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            s: budget * weight / sum(weights.values()) for s, weight in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]


def test_sampled_source_size_is_within_half_a_document_of_target(
    spark, many_partitions, settings
):
    rng = random.Random(0)
    sources = ["hot"] * 8 + ["B", "a", "a", "\uffff", "\U00010000", "é", None]
    rows = [
        (n, "w " * rng.randrange(40), None, rng.choice(sources)) for n in range(1500)
    ]
    docs = documents(spark, [*rows, (2000, None, None, "silent")])
    plan = collect_records(recipes.plan_default_mix(docs, word_count()))
    sizes, sampled_sizes = Counter(), Counter()
    for entry in plan:
        assert entry["size"] == len((entry["row"]["text"] or "").split())
        assert len(entry["positions"]) <= 2
        sizes[entry["row"]["source"]] += entry["size"]
        sampled_sizes[entry["row"]["source"]] += entry["size"] * len(entry["positions"])
    targets = expected_capped_targets(sizes)
    for entry in plan:
        source = entry["row"]["source"]
        assert entry["source_size"] == sizes[source]
        assert entry["target"] == pytest.approx(targets[source])
        assert abs(sampled_sizes[source] - targets[source]) <= 20

    settings({"spark.sql.shuffle.partitions": "3"})
    repartitioned_plan = collect_records(
        recipes.plan_default_mix(docs.repartition(5), word_count())
    )
    assert sorted(map(str, repartitioned_plan)) == sorted(map(str, plan))


def test_curriculum_counts_match_schedule_integrals(spark):
    schedules = {"rising": (0, 4), "flat": (1,), "paused": (3, 0, 0, 3)}
    rows = [(n, "", None, [*schedules, "unnamed"][n % 4]) for n in range(4000)]
    plan_df = plan_mix(
        documents(spark, rows), schedules_by_name(schedules), lit(1), max_epochs=9
    )
    stream = build_curriculum(plan_df).select("position", "row.source").collect()
    assert [row.position for row in stream] == sorted(row.position for row in stream)
    positions = defaultdict(list)
    for position, source in stream:
        positions[source].append(position)
    assert Counter(row.source for row in stream) == {
        "rising": 2000,
        "flat": 1000,
        "paused": 1000,
    }
    for source, knots in schedules.items():
        for cutoff in (0.1, 0.3, 0.5, 0.8, 1):
            times = np.linspace(0, cutoff, 2001)
            integral = np.trapezoid(
                np.interp(times, np.linspace(0, 1, len(knots)), knots), times
            )
            assert np.searchsorted(positions[source], cutoff) == pytest.approx(
                1000 * integral, abs=1
            )


def test_edge_case_rows_are_planned_once_and_preserved(spark):
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True)
    plan_df = plan_mix(
        docs, schedules_by_name(dict.fromkeys(["s", "t", "", None], [1])), word_count()
    )
    assert plan_df.count() == len(EDGE_CASE_ROWS)
    rows = collect_records(build_curriculum(plan_df).select("row.*"))
    nonblank_rows = [row for row in EDGE_CASE_ROWS if (row[1] or "").encode().split()]
    assert Counter(tuple(row.values())[:4] for row in rows) == Counter(nonblank_rows)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def test_source_mix_report_is_built_from_sorted_stream(
    spark, tmp_path, many_partitions
):
    rows = [
        *EDGE_CASE_ROWS,
        *((n, "w " * (n % 40), None, f"s{n % 3}") for n in range(200, 500)),
    ]
    docs = documents(spark, rows)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    plan_df = recipes.plan_default_mix(docs, word_count()).selectExpr(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        "size * size(positions) taken",
        "positions",
    )
    expected = collect_records(plan_df)
    report_df = queries.source_mix(spark, str(tmp_path))
    assert sorted(map(str, collect_records(report_df))) == sorted(map(str, expected))

    parts = [pq.read_table(file) for file in sorted(report_df.inputFiles())]
    stream = [
        row["position"]
        for part in parts
        for row in part.to_pylist()
        if "position" in row
    ]
    assert stream == sorted(
        position for row in expected for position in row["positions"]
    )


def test_rejects_negative_weight():
    with pytest.raises(ValueError):
        schedules_by_name({"a": (1, -1)})


def test_word_count_splits_only_on_ascii_whitespace(spark):
    code_points = [*range(0x3100), 0xFEFF, 0x1F600]
    docs = documents(spark, [(code, f"a{chr(code)}b") for code in code_points])
    counts = dict(docs.select("doc_id", word_count()).collect())
    assert counts == {
        code: 2 if chr(code) in " \t\n\v\f\r" else 1 for code in code_points
    }
