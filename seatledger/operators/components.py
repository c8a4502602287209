"""Connected components of a graph whose nodes are 64-bit integers."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from seatledger.operators.joins import lookup_join
from seatledger.shipping import ship_package
from seatledger.sources.scratch import materialize, materialize_narrow


def merge_component_labels(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge components along edges between node indices, labeling each by its smallest index."""
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((compressed := labels[labels]) != labels).any():
            labels = compressed
    return labels


def _to_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Rewrite edges so that each node points directly to the smallest node in its component."""
    endpoints = np.concatenate([batch[side] for side in (0, 1) for batch in batches])
    nodes, indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[
        merge_component_labels(np.arange(len(nodes)), *indices.reshape(2, -1))
    ]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "component": roots[nodes != roots]}
    )


def _contract_edges(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= limit:
            yield _to_star_edges(buffer)
            buffer = []
    if buffer:
        yield _to_star_edges(buffer)


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with an outgoing edge and at least one other edge, and their smallest target."""
    endpoints = edges.selectExpr(
        "stack(2, node, component, component, NULL) AS (component, next)"
    )
    nodes = endpoints.groupBy("component").agg(
        F.min("next").alias("next"), count("*").alias("roles")
    )
    return materialize_narrow(nodes.filter("next IS NOT NULL AND roles > 1"))


def connected_components(
    input_edges: DataFrame, edges_per_task: int = 500_000
) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, identified by its root (smallest node).

    ``input_edges`` has two columns. Direction, duplicates, self-loops and edges with a null
    endpoint are ignored.

    In each iteration, tasks contract their edges into stars, then pointer jumping redirects every
    edge to its target's target, so a chain converges in a logarithmic number of iterations. A task
    processes a bounded number of edges at a time, and contraction leaves a high-degree node one
    outgoing edge per task. A graph that fits in one task needs only one iteration.
    """
    ship_package(input_edges.sparkSession)

    def contract(edges: DataFrame) -> DataFrame:
        contract_partition = partial(_contract_edges, limit=2 * edges_per_task)
        return materialize(
            edges.mapInArrow(contract_partition, "node long, component long")
        )

    valid_edges = (
        input_edges.toDF("a", "b")
        .dropna()
        .selectExpr("bigint(a) AS a", "bigint(b) AS b")
    )
    edges = materialize_narrow(valid_edges)
    n_tasks = max(1, -(-edges.count() // edges_per_task))
    edges = contract(edges.coalesce(n_tasks))
    while n_tasks > 1 and not (unconverged := _find_unconverged_nodes(edges)).isEmpty():
        edges_with_next = lookup_join(edges, unconverged, ["component"])
        edges = edges_with_next.select(
            "node", coalesce("next", "component").alias("component")
        )
        edges = contract(edges.repartition(n_tasks, "node"))
    return edges


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``, defaulting to the node itself."""
    joined = lookup_join(df, components, ["node"])
    return joined.withColumn("component", coalesce("component", "node"))
