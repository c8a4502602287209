from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from seatledger.llm import embedding_duplicates
from seatledger.llm.embedding_duplicates import (
    CellIndexConfig,
    find_embedding_duplicates,
    find_nearest_cells,
)
from tests.helpers import find_connected_components


def table(spark, matrix):
    columns = {"vec_id": range(len(matrix)), "embedding": list(matrix)}
    conflicting_columns = {
        name: [name] * len(matrix)
        for name in ("node", "cell", "digest", "kept", "count")
    }
    return spark.createDataFrame(pa.table(columns | conflicting_columns)).repartition(3)


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def build_adjacency_matrix(matrix):
    normalized = l2_normalize(matrix.astype(float))
    return (normalized @ normalized.T >= 0.9) & ~np.eye(len(normalized), dtype=bool)


def test_blockwise_cell_search_matches_brute_force(spark, many_partitions):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(40, 12))[rng.integers(0, 40, 600)]
    matrix[:200] = matrix[0]
    matrix[50:] += rng.normal(scale=0.35, size=(550, 12))
    matrix = rng.permutation(matrix).astype(np.float32)
    adjacency = build_adjacency_matrix(matrix)
    roots = find_connected_components(np.argwhere(adjacency).tolist())
    config = CellIndexConfig(cell_size=150, block_rows=128, iterations=1)
    result_df = find_embedding_duplicates(table(spark, matrix), index=config)
    assert sorted(map(tuple, result_df.collect())) == [
        (n, degree, roots.get(n, n), roots.get(n, n) == n)
        for n, degree in enumerate(adjacency.sum(1))
    ]


def make_near_threshold_pairs(num_pairs):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(num_pairs, 64)))
    orthogonal = rng.normal(size=(num_pairs, 64))
    orthogonal = l2_normalize(
        orthogonal - base * (orthogonal * base).sum(1, keepdims=True)
    )
    return base, 0.901 * base + (1 - 0.901**2) ** 0.5 * orthogonal


@pytest.mark.parametrize("cells", [1, 3, 256, 4096, CellIndexConfig().max_cells])
def test_similar_vectors_are_candidates_at_any_index_size(cells):
    centroids = l2_normalize(np.random.default_rng(2).normal(size=(cells, 64)))
    cones = []
    for vectors in make_near_threshold_pairs(1000):
        cell_ids = np.unique(
            find_nearest_cells(vectors, centroids), return_inverse=True
        )[1]
        cones.append(
            embedding_duplicates.compute_bounding_cones(vectors, cell_ids)[cell_ids]
        )
    assert embedding_duplicates.cones_may_match(*cones, 0.9).diagonal().all()


def count_neighbors(matrix):
    normalized = l2_normalize(matrix.astype(float))
    return np.concatenate(
        [
            (block @ normalized.T >= 0.9).sum(1) - 1
            for block in np.array_split(normalized, 60)
        ]
    )


def test_counts_all_links_in_large_near_duplicate_cluster(spark):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(24_000, 64)).astype(np.float32)
    matrix[:20_000] = rng.normal(size=64) + 0.1 * matrix[:20_000]
    result = find_embedding_duplicates(table(spark, matrix)).toArrow().sort_by("vec_id")
    link_counts = np.asarray(result["n_links"])
    expected = count_neighbors(matrix)
    assert link_counts.sum() == expected.sum()
    assert (link_counts == expected).all()
    assert result["component_id"].to_pylist() == [0] * 20_000 + list(
        range(20_000, 24_000)
    )


def test_block_pruning_preserves_all_links(spark):
    matrix = np.random.default_rng(4).normal(size=(1500, 3))
    config = CellIndexConfig(cell_size=50, block_rows=64, iterations=1)
    result = (
        find_embedding_duplicates(table(spark, matrix), index=config)
        .toArrow()
        .sort_by("vec_id")
    )
    assert result["n_links"].to_pylist() == count_neighbors(matrix).tolist()
    cones = embedding_duplicates.compute_bounding_cones(np.eye(3), np.arange(3))
    assert (embedding_duplicates.cones_may_match(cones, cones, 0.9) == np.eye(3)).all()


def test_recall_of_pairs_just_above_threshold(spark):
    matrix = np.vstack(make_near_threshold_pairs(2000))
    result_df = find_embedding_duplicates(
        table(spark, matrix), index=CellIndexConfig(cell_size=20)
    )
    link_counts = np.array(
        [row.n_links for row in result_df.orderBy("vec_id").collect()]
    )
    expected = build_adjacency_matrix(matrix).sum(axis=1)
    assert (link_counts == expected).all()


def test_recall_with_thousands_of_cells(spark):
    num_pairs = 10_000
    vectors_df = table(spark, np.vstack(make_near_threshold_pairs(num_pairs)))
    result_df = find_embedding_duplicates(
        vectors_df, index=CellIndexConfig(cell_size=4, iterations=1)
    )
    linked_rows = result_df.filter("n_links > 0").collect()
    assert all(
        (row.n_links, row.component_id) == (1, row.vec_id % num_pairs)
        for row in linked_rows
    )
    assert len(linked_rows) == 2 * num_pairs


def test_vectors_with_less_common_dimension_are_not_truncated(spark):
    rng = np.random.default_rng(5)
    low_dim = rng.normal(size=(6000, 16))
    high_dim = np.tile(rng.normal(size=(400, 64)), (2, 1))
    high_dim[:, :16] = rng.normal(scale=0.1, size=(800, 16))
    vectors_df = table(spark, [*low_dim, *high_dim, np.ones(3), np.full(3, 2.0)])
    link_counts = (
        find_embedding_duplicates(vectors_df)
        .toArrow()
        .sort_by("vec_id")["n_links"]
        .to_pylist()
    )
    assert sum(link_counts[6000:6800]) == 800
    assert link_counts == [*count_neighbors(low_dim), *count_neighbors(high_dim), 1, 1]
    centroids = embedding_duplicates.fit_centroids(
        vectors_df, CellIndexConfig(iterations=1)
    )
    assert sorted(matrix.shape for matrix in centroids.values()) == [(2, 64), (12, 16)]


def test_handles_edge_case_vectors(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, inf],
        [1.0, -inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors, 100),
        *[(1, [1.0, 1.0])] * 2,
        (2, [1e200, 1e200]),
        (3, [1e-200, 1e-200]),
        (4, [1.0, 1.0, 0.0]),
        (5, [-1.0, -1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert Counter(
        map(tuple, find_embedding_duplicates(vectors_df).collect())
    ) == Counter(
        [
            *((n, 0, n, True) for n in (4, 5, None, *range(100, 114))),
            *((n, 3, 1, n == 1) for n in (1, 1, 2, 3)),
        ]
    )
