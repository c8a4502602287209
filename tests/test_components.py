import random

import pytest

from seatledger.operators.components import connected_components
from tests.helpers import find_connected_components


def make_graph(shape):
    rng = random.Random(4)
    ids = rng.sample(range(-(2**61), 2**61), 400)
    return {
        "chain": list(zip(ids, ids[1:])),
        "hub with the largest id": [(max(ids), node) for node in ids],
        "sparse": [(rng.choice(ids), rng.choice([*ids, None])) for _ in range(220)],
        "empty": [],
    }[shape]


@pytest.mark.parametrize(
    "shape", ["chain", "hub with the largest id", "sparse", "empty"]
)
def test_components_are_independent_of_edge_partitioning(spark, shape):
    edges = make_graph(shape)
    roots = find_connected_components(edge for edge in edges if None not in edge)
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    edges_df = spark.createDataFrame(edges, "a long, b long")
    for edges_per_task in (60, 10_000):
        assert (
            sorted(map(tuple, connected_components(edges_df, edges_per_task).collect()))
            == expected
        )
