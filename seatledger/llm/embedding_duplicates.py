"""Near-duplicate detection for embeddings, using a spherical k-means index.

Each distinct vector is assigned to its nearest cell, then vectors are sorted by cell and split into
equal-sized blocks. Block pairs are compared by double-precision matrix multiplication, unless the
triangle inequality rules out a match between any of their cells. The index therefore only prunes
comparisons and never affects the result. If cells are too wide to prune, the cost is quadratic.
Matching pairs are never shuffled: each task emits one match count and one edge per vector.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    exists,
    explode,
    expr,
    forall,
    isnotnull,
    lit,
    size,
    when,
    xxhash64,
)

from seatledger.llm.arrays import to_ragged_array
from seatledger.llm.frames import Columns, map_batches, map_groups, split_tile
from seatledger.operators.components import (
    connected_components,
    merge_component_labels,
    with_component,
)
from seatledger.operators.frames import from_records
from seatledger.operators.joins import lookup_join
from seatledger.operators.ordering import with_global_row_number
from seatledger.sources.scratch import materialize, materialize_narrow

_MAX_SCORES_PER_CHUNK = 1 << 20
# In radians; well above the rounding error of arccos near 1.
_ANGLE_TOLERANCE = 1e-5

Centroids = Mapping[int, np.ndarray]


@dataclass(frozen=True)
class CellIndexConfig:
    """Tuning parameters for the k-means index.

    The index has one cell per ``cell_size`` vectors of the same dimension. ``max_cells`` caps the
    total across dimensions, which bounds the centroids that are collected and broadcast. Each
    centroid is fitted on about ``training_rows_per_cell`` sampled vectors; all vectors are then
    indexed. A task compares two blocks of ``block_rows`` rows at a time. None of these settings
    affects which vectors match.
    """

    cell_size: int = 512
    max_cells: int = 1 << 16
    training_rows_per_cell: int = 64
    iterations: int = 4
    block_rows: int = 4096


def _to_unit_vectors(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert embeddings of dimension ``dim`` to a matrix of L2-normalised rows."""
    matrix = to_ragged_array(embeddings)[0].astype(float).reshape(-1, dim)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 0.5)


def _chunk_slices(num_rows: int, num_columns: int) -> Iterator[slice]:
    step = max(1, _MAX_SCORES_PER_CHUNK // max(num_columns, 1))
    return (slice(start, start + step) for start in range(0, num_rows, step))


def _cosines_to_angles(cosines: np.ndarray | float) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def find_nearest_cells(unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each row."""
    nearest = np.empty(len(unit_vectors), np.int32)
    for chunk in _chunk_slices(len(unit_vectors), len(centroids)):
        nearest[chunk] = (unit_vectors[chunk] @ centroids.T).argmax(axis=1)
    return nearest


def _unit_vectors_by_dimension(
    embeddings: pa.Array, centroids: Centroids
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (dimension, row indices, unit vectors) for each dimension that has centroids."""
    dims = np.asarray(pc.list_value_length(embeddings))
    for dim in centroids.keys() & set(dims.tolist()):
        indices = np.flatnonzero(dims == dim)
        yield dim, indices, _to_unit_vectors(embeddings.take(indices), dim)


def _sum_vectors_by_cell(
    batches: Iterator[pa.RecordBatch], centroids: Centroids
) -> Iterator[Columns]:
    sums = {dim: np.zeros_like(matrix) for dim, matrix in centroids.items()}
    for batch in batches:
        for dim, _, unit_vectors in _unit_vectors_by_dimension(
            batch["embedding"], centroids
        ):
            np.add.at(
                sums[dim],
                find_nearest_cells(unit_vectors, centroids[dim]),
                unit_vectors,
            )
    for dim, matrix in sums.items():
        nonzero = np.flatnonzero(matrix)
        yield {
            "width": np.full(len(nonzero), dim),
            "entry": nonzero,
            "value": matrix.take(nonzero),
        }


def fit_centroids(vectors: DataFrame, index: CellIndexConfig) -> Centroids:
    """Fit spherical k-means (Lloyd's algorithm) for each dimension that needs multiple cells."""
    embeddings = vectors.select("embedding", size("embedding").alias("width"))
    counts = dict(
        embeddings.groupBy("width")
        .count()
        .filter(col("count") > index.cell_size)
        .collect()
    )
    total, plans = sum(counts.values()), []
    for dim, count in counts.items():
        if (
            num_cells := min(
                -(-count // index.cell_size), index.max_cells * count // total
            )
        ) > 1:
            sample_fraction = num_cells * index.training_rows_per_cell / count
            plans.append({"width": dim, "cells": num_cells, "share": sample_fraction})
    if not plans:
        return {}
    plans_df = from_records(
        vectors.sparkSession, plans, "width int, cells int, share double"
    )
    uniform_hash = xxhash64("embedding") / 2.0**64 + 0.5
    sample = embeddings.join(broadcast(plans_df), "width").filter(
        uniform_hash < col("share")
    )
    sample = materialize_narrow(sample.select("width", "embedding"))

    centroids = {}
    for plan in plans:
        seeds = (
            sample.filter(col("width") == plan["width"])
            .orderBy(uniform_hash)
            .limit(plan["cells"])
        )
        if len(seed_vectors := seeds.toArrow()["embedding"]):
            centroids[plan["width"]] = _to_unit_vectors(seed_vectors, plan["width"])
    for _ in range(index.iterations):
        sum_by_cell = partial(_sum_vectors_by_cell, centroids=dict(centroids))
        partial_sums = map_batches(
            sample, sum_by_cell, "width int, entry long, value double"
        )
        totals = (
            partial_sums.groupBy("width", "entry")
            .agg(F.sum("value").alias("value"))
            .toArrow()
        )
        for dim, matrix in centroids.items():
            dim_totals = totals.filter(pc.equal(totals["width"], dim))
            sums = np.bincount(
                dim_totals["entry"], dim_totals["value"], matrix.size
            ).reshape(-1, dim)
            norms = np.linalg.norm(sums, axis=1, keepdims=True)
            centroids[dim] = np.divide(sums, norms, out=matrix.copy(), where=norms > 0)
    return centroids


def _assign_cells(batch: pa.RecordBatch, centroids: Centroids) -> Columns:
    cells = np.zeros(len(batch), np.int32)
    for dim, indices, unit_vectors in _unit_vectors_by_dimension(
        batch["embedding"], centroids
    ):
        cells[indices] = find_nearest_cells(unit_vectors, centroids[dim])
    return {**dict(zip(batch.column_names, batch.columns)), "cell": cells}


def compute_bounding_cones(unit_vectors: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return one row per cell: its unit centre, followed by the maximum angle to any member."""
    _, first_indices, cells = np.unique(cells, return_index=True, return_inverse=True)
    sums = np.zeros((len(first_indices), unit_vectors.shape[1]))
    radii = np.zeros(len(first_indices))
    np.add.at(sums, cells, unit_vectors)
    norms = np.linalg.norm(sums, axis=1, keepdims=True)
    centres = np.divide(sums, norms, out=unit_vectors[first_indices], where=norms > 0.5)
    np.maximum.at(
        radii, cells, _cosines_to_angles((unit_vectors * centres[cells]).sum(axis=1))
    )
    return np.column_stack([centres, radii])


def cones_may_match(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the cone pairs close enough to reach a cosine similarity of ``threshold``."""
    gaps = (
        _cosines_to_angles(left[:, :-1] @ right[:, :-1].T) - left[:, -1:] - right[:, -1]
    )
    return gaps <= _cosines_to_angles(threshold) + _ANGLE_TOLERANCE


def _compute_block_cones(block: pa.Table) -> Columns:
    unit_vectors = _to_unit_vectors(block["embedding"], block["width"][0].as_py())
    cones = compute_bounding_cones(unit_vectors, np.asarray(block["cell"]))
    return {
        "width": block["width"][:1],
        "block": block["block"][:1],
        "cones": [cones.ravel()],
    }


def _filter_block_pairs(pairs: pa.RecordBatch, threshold: float) -> Columns:
    is_candidate = np.zeros(len(pairs), bool)
    for row, dim in enumerate(pairs["width"].to_pylist()):
        cones = (
            np.asarray(pairs[side][row].values) for side in ("low_cones", "high_cones")
        )
        is_candidate[row] = cones_may_match(
            *(side.reshape(-1, dim + 1) for side in cones), threshold
        ).any()
    return {name: pairs[name].filter(is_candidate) for name in ("width", "low", "high")}


def _find_candidate_block_pairs(
    blocked_vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return ``width``, ``low`` and ``high`` for each block pair that could contain a match."""
    schema = "width int, block long, cones array<double>"
    cones = materialize_narrow(
        map_groups(blocked_vectors, ["width", "block"], _compute_block_cones, schema)
    )
    low_blocks = cones.selectExpr("width", "block AS low", "cones AS low_cones")
    high_blocks = cones.selectExpr(
        "width",
        "block AS high",
        "cones AS high_cones",
        "explode(sequence(0L, block)) AS low",
    )
    filter_pairs = partial(_filter_block_pairs, threshold=threshold)
    pairs = high_blocks.join(low_blocks, ["width", "low"])
    return map_batches(
        pairs, partial(map, filter_pairs), "width int, low long, high long"
    )


def _compare_tile(tile: pa.Table, threshold: float) -> Columns:
    """Return the match count and local component root of each vector with matches in the tile."""
    unit_vectors = _to_unit_vectors(tile["embedding"], tile["width"][0].as_py())
    nodes = np.asarray(tile["node"])
    copies = np.asarray(tile["copies"])
    left, right = split_tile(tile)
    is_diagonal = tile["low"][0] == tile["high"][0]
    right_vectors = unit_vectors[right]

    degrees = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for chunk in _chunk_slices(len(left), len(right)):
        start = chunk.start if is_diagonal else 0
        left_indices = left[chunk]
        right_indices = right[start:]
        is_match = unit_vectors[left_indices] @ right_vectors[start:].T >= threshold
        if is_diagonal:
            is_match &= left_indices[:, None] < right_indices
        has_match = is_match.any(axis=1)
        left_indices = left_indices[has_match]
        is_match = is_match[has_match]
        degrees[left_indices] += np.einsum("ij,j->i", is_match, copies[right_indices])
        degrees[right_indices] += np.einsum("ij,i->j", is_match, copies[left_indices])
        rows, columns = np.nonzero(
            is_match & (roots[left_indices, None] != roots[right_indices])
        )
        roots = merge_component_labels(
            roots, left_indices[rows], right_indices[columns]
        )
    return {
        "node": nodes[degrees > 0],
        "root": nodes[roots][degrees > 0],
        "links": degrees[degrees > 0],
    }


def _find_similarity_edges(
    distinct: DataFrame, threshold: float, index: CellIndexConfig
) -> DataFrame:
    assign = partial(_assign_cells, centroids=fit_centroids(distinct, index))
    vectors = distinct.select(
        "node", "copies", "embedding", size("embedding").alias("width")
    )
    schema = f"{vectors.schema.toDDL()}, cell int"
    assigned = materialize(map_batches(vectors, partial(map, assign), schema))
    ranked = with_global_row_number(
        assigned, ["width", "cell", xxhash64("embedding")], "rank"
    )
    blocked_vectors = ranked.withColumn(
        "block", expr(f"rank div {index.block_rows}")
    ).drop("rank")

    block_id = explode(array_distinct(array("low", "high")))
    candidates = materialize_narrow(
        _find_candidate_block_pairs(blocked_vectors, threshold)
    ).withColumn("block", block_id)
    return map_groups(
        blocked_vectors.join(candidates, ["width", "block"]),
        ["width", "low", "high"],
        partial(_compare_tile, threshold=threshold),
        "node long, root long, links long",
    )


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.9,
    index: CellIndexConfig = CellIndexConfig(),
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two vectors are linked if and only if their cosine similarity is at least ``threshold``. Each
    connected component is identified by its smallest id, which is the one kept. Identical vectors
    are compared once but counted per occurrence, including duplicate rows. Rows with the same id
    share their links.

    A vector has no links if it is null, empty or zero, contains a null or non-finite value, or has
    a null id. Vectors of different dimensions are never linked. Other columns are ignored, and
    empty input returns no rows.
    """
    is_float32 = dict(vectors.dtypes)["embedding"] == "array<float>"
    embedding = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_valid = (
        isnotnull("vec_id")
        & forall(embedding, lambda value: F.abs(value) < float("inf"))
        & exists(embedding, lambda value: value != 0)
    )
    digest = array(*(xxhash64(lit(seed), embedding) for seed in range(2)))
    hashed = vectors.select(
        col("vec_id").cast("long"), embedding, when(is_valid, digest).alias("digest")
    )
    grouped = hashed.filter(isnotnull("digest")).groupBy("digest", "embedding")
    distinct = materialize(
        grouped.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )

    edges = materialize_narrow(_find_similarity_edges(distinct, threshold, index))
    components = connected_components(edges.select("node", "root"))
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))

    exact_duplicates = distinct.filter("copies > 1").drop("embedding")
    nodes = lookup_join(hashed.drop("embedding"), exact_duplicates, ["digest"])
    nodes = nodes.withColumn(
        "node", expr("if(digest IS NULL, NULL, coalesce(node, vec_id))")
    )
    return with_component(
        lookup_join(nodes, link_counts, ["node"]), components
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0) + coalesce(copies, 1) - 1 AS n_links",
        "coalesce(component, vec_id) AS component_id",
        "vec_id <=> coalesce(component, vec_id) AS kept",
    )
