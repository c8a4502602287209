import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from seatledger.llm import near_duplicates
from seatledger.llm.bagminhash import (
    ShingleBags,
    build_shingle_bags,
    compute_signatures,
)
from seatledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.helpers import collect_records, find_connected_components
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    generate_text,
)


def bag(text):
    words = (text or "").encode().lower().split()
    return Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def multiset_jaccard(left, right):
    return (left & right).total() / max((left | right).total(), 1)


def make_corpus():
    """Build a corpus of near-threshold clusters, chained edits, boilerplate, repeats and skew."""
    texts = [
        mutate_text(generate_text(cluster, 150), n % 6, n)
        for cluster in range(4)
        for n in range(30)
    ]
    texts.append(generate_text(9, 200))
    for step in range(12):
        texts.append(mutate_text(texts[-1], 3, step))
    texts += [
        f"{generate_text(10, 80)} {generate_text(100 + n, 5 + n % 40)}"
        for n in range(80)
    ]
    texts += [
        "a b c d e f " * repeats + generate_text(11, 20) for repeats in (1, 10, 11, 30)
    ]
    texts += ["Hot  text"] * 60 + [
        "hot text",
        "cold text",
        "1 2 3 4 5 6 7 8",
        "1 2 3 4 5 6 7 8 9",
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def test_bag_weights_match_full_text_shingle_counts():
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e " * 9,
        "{0}y {0}z a b c d {1}z".format("x" * 20, "X" * 20),
    ]
    bags = build_shingle_bags(pa.array(texts), 5)
    for weights, text in zip(np.split(bags.weights, bags.bounds[1:-1]), texts):
        assert sorted(weights) == sorted(bag(text).values())


@pytest.mark.parametrize("largest_weight", [1, 3, 1000])
def test_signatures_estimate_weighted_jaccard_without_bias(largest_weight):
    rng = np.random.default_rng(largest_weight)
    weights = rng.integers(0, largest_weight + 1, (300, 2, 12))
    weights[:, :, 0] = 1
    elements = rng.integers(0, 2**52, (300, 1, 12), np.uint64).repeat(2, axis=1)
    bounds = np.append(0, (weights > 0).sum(axis=2).cumsum())
    signatures = compute_signatures(
        ShingleBags(elements[weights > 0], weights[weights > 0], bounds), 125
    )
    exact_jaccard = weights.min(axis=1).sum(axis=1) / weights.max(axis=1).sum(axis=1)
    errors = (signatures[::2] == signatures[1::2]).mean(axis=1) - exact_jaccard
    assert abs(errors.mean()) < 0.008
    assert errors.var() == pytest.approx(
        (exact_jaccard * (1 - exact_jaccard) / 125).mean(), rel=0.3
    )


def test_signatures_are_independent_of_batching():
    batch_signatures = compute_signatures(
        build_shingle_bags(pa.array(EDGE_CASE_TEXTS), 5), 125
    )
    for text, signature in zip(EDGE_CASE_TEXTS, batch_signatures):
        assert (
            compute_signatures(
                build_shingle_bags(pa.array([text], pa.string()), 5), 125
            )
            == signature
        ).all()


@pytest.mark.parametrize(
    "how", [SimilarityConfig(), SimilarityConfig(shingles_per_block=600)]
)
def test_clusters_match_all_pairs_comparison(spark, many_partitions, how):
    rows = make_corpus()
    bags = [bag(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    roots = find_connected_components(
        p for p in pairs if multiset_jaccard(bags[p[0]], bags[p[1]]) >= 0.8
    )
    class_ids = [roots.get(doc_id, doc_id) for doc_id, _ in rows]
    assert sorted(
        map(tuple, find_near_duplicates(documents(spark, rows), how).collect())
    ) == [
        (doc_id, root, class_ids.count(root), doc_id == root)
        for doc_id, root in enumerate(class_ids)
    ]


def test_candidate_pruned_from_large_bucket_remains_in_other_buckets(spark):
    bags = [
        (node, [*range(6), *range(100 * node, 100 * node + 4)], 10)
        for node in range(1, 9)
    ]
    bags.append((9, *bags[0][1:]))
    bags = spark.createDataFrame(bags, "node long, bag array<long>, size long")
    bucket_members = [(2, node) for node in range(1, 9)] + [(1, 1), (1, 9)]
    members_df = spark.createDataFrame(bucket_members, "home long, node long")
    members_df = members_df.selectExpr("*", "node AS component", "10L AS size")
    candidates_df = near_duplicates._prune_candidates(
        members_df, bags, SimilarityConfig(shingles_per_block=50)
    )
    assert sorted(candidates_df.select("home", "node").collect()) == [(1, 1), (1, 9)]


def test_deduplication_keeps_one_row_per_cluster_for_edge_cases(spark):
    long_text = EDGE_CASE_TEXTS[-1]
    shared_prefix_text = (
        " ".join(long_text.split()[:40_000]) + " " + generate_text(50, 20_000)
    )
    rows = [
        *EDGE_CASE_ROWS,
        (300, mutate_text(long_text, 200, 0)),
        (301, shared_prefix_text),
    ]
    docs = documents(spark, rows, clashing=True)
    deduped_df = drop_near_duplicates(docs)
    deduped_rows = collect_records(deduped_df)
    dropped_ids = Counter(row[0] for row in rows) - Counter(
        row["doc_id"] for row in deduped_rows
    )
    assert dropped_ids == {7: 1, 101: 1, 300: 1} and len(deduped_rows) == len(rows) - 3
    assert deduped_df.columns == docs.columns
    assert all(
        row[name] == name for row in deduped_rows for name in CONFLICTING_COLUMNS
    )
