"""Sharding by balanced label propagation, which co-locates linked documents in equal-sized shards.

Based on Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (2013).
Linked documents start evenly distributed. In each round a join finds the shard that holds the most
neighbours of each document, and moves are accepted subject to shard capacity. Unlinked documents
do not affect the edge cut, so they are assigned last to balance the shards.
"""

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    get,
    greatest,
    isnotnull,
    lit,
    log2,
    pmod,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from seatledger.functions.literals import constant_array
from seatledger.llm.frames import hash_range_bucket, row_as_struct
from seatledger.operators.frames import from_records, union_all
from seatledger.operators.joins import lookup_join
from seatledger.operators.ordering import with_preceding_aggregates, running_sum
from seatledger.sources.scratch import materialize, materialize_narrow

_DOCUMENT_COLUMNS = ["row", "doc_id", "size", "ticket", "degree"]
_MOVE_GROUP_KEY = ["shard", "target", "urgency", "lot"]
_MAX_MOVE_BUCKETS = 1 << 14


def build_edges_by_key(docs: DataFrame, key: str) -> DataFrame:
    """Link each document to the smallest id with the same ``key``. Null keys never match."""
    hubs_df = docs.groupBy(key).agg(
        F.min("doc_id").alias("hub"), count("*").alias("members")
    )
    members_df = lookup_join(
        docs.select("doc_id", key), hubs_df.filter("members > 1"), [key], "inner"
    )
    return members_df.filter("doc_id != hub").select("doc_id", "hub")


def _compute_shard_loads(assignments: DataFrame, num_shards: int) -> np.ndarray:
    size_by_shard = dict(assignments.groupBy("shard").sum("size").collect())
    return np.array([size_by_shard.get(shard, 0) for shard in range(num_shards)])


def _compute_fill_quotas(loads: np.ndarray, total_size: int) -> np.ndarray:
    """Split ``total_size`` across shards by filling the least loaded ones to a common level."""
    levels = (np.sort(loads).cumsum() + total_size) / np.arange(1, len(loads) + 1)
    return np.maximum(levels.min() - loads, 0)


def _order_by_size_tier(df: DataFrame, mean_size: float) -> DataFrame:
    """Add a size ``tier`` and the total size of preceding rows in each (linked, tier) group."""
    tier = (
        when(col("size") > mean_size, 0)
        .when(col("size") > mean_size / 3, 1)
        .otherwise(2)
    )
    df = df.withColumns({"tier": tier, "section": hash_range_bucket(df, "ticket")})
    preceding_size = running_sum(col("size"))
    return with_preceding_aggregates(
        df, ["linked", "tier"], "section", ["ticket"], before=preceding_size
    )


def _fill_shards(
    tiered_docs: DataFrame, loads: np.ndarray
) -> tuple[DataFrame, np.ndarray]:
    """Assign documents to balance the shard loads. Each tier evens out the remaining imbalance."""
    size_by_tier = dict(tiered_docs.groupBy("tier").sum("size").collect())
    midpoint = col("before") + col("size") / 2
    assigned_dfs = [
        tiered_docs.limit(0).select(*_DOCUMENT_COLUMNS, lit(0).alias("shard"))
    ]
    for tier, tier_size in sorted(size_by_tier.items()):
        shard_ends = constant_array(
            _compute_fill_quotas(loads, tier_size).cumsum()[:-1].tolist(), "double"
        )
        shard = size(F.filter(shard_ends, lambda end: end <= midpoint)).alias("shard")
        assigned_dfs.append(
            tiered_docs.filter(col("tier") == tier).select(*_DOCUMENT_COLUMNS, shard)
        )
        loads = loads + _compute_shard_loads(assigned_dfs[-1], len(loads))
    return union_all(assigned_dfs), loads


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, round_index: int, num_buckets: int
) -> DataFrame:
    """Add a ``target`` shard that reduces the edge cut, the move's ``urgency``, and ``may_move``.

    ``urgency`` is the move's priority. It rises with the gain in local edges and falls with the
    minimum degree of the neighbours in the target shard, so that a very large group does not
    displace small groups from their shard.

    Two neighbours that both moved would only swap shards. To prevent this, a document may move only
    towards a neighbour with a smaller id in even rounds, and with a larger id in odd rounds.
    """
    neighbour_shards_df = assignments.selectExpr(
        "doc_id AS neighbour", "shard AS target", "degree"
    )
    is_allowed_direction = (col("neighbour") < col("doc_id")) == (round_index % 2 == 0)
    votes_df = (
        lookup_join(edges, neighbour_shards_df.distinct(), ["neighbour"], "inner")
        .groupBy("doc_id", "target")
        .agg(
            count("*").alias("votes"),
            bool_or(is_allowed_direction).alias("may_move"),
            F.min("degree").alias("crowd"),
        )
        .groupBy("doc_id")
        .agg(
            collect_list(struct("votes", "may_move", "target", "crowd")).alias(
                "options"
            )
        )
    )
    current_option = get(
        F.filter("options", lambda option: option.target == col("shard")), 0
    )
    best_option = array_max("options")
    gain = best_option.votes - zeroifnull(current_option.votes)
    return lookup_join(assignments, votes_df, ["doc_id"]).select(
        *assignments.columns,
        when(gain > 0, best_option.target).alias("target"),
        floor(log2(gain / best_option.crowd)).cast("int").alias("urgency"),
        pmod("ticket", lit(num_buckets)).cast("int").alias("lot"),
        best_option.may_move.alias("may_move"),
    )


def _accept_moves(
    move_groups: list[Row], loads: np.ndarray, capacity: float
) -> tuple[list[Row], np.ndarray]:
    """Return the move groups that overload no shard, and the resulting loads.

    All moves are accepted initially, so that shards can exchange documents. Overloaded shards then
    reject their lowest-priority incoming moves until no shard is overloaded.
    """
    limits = np.maximum(loads, capacity)
    loads = loads.copy()
    moves_by_target = defaultdict(list)
    for move in sorted(move_groups, key=lambda move: (-move.urgency, move.size, move)):
        moves_by_target[move.target].append(move)
        loads[[move.shard, move.target]] += (-move.size, move.size)
    while (overloaded := np.flatnonzero(loads > limits)).size:
        move = moves_by_target[overloaded[0]].pop()
        loads[[move.shard, move.target]] += (move.size, -move.size)
    return [
        move for accepted_moves in moves_by_target.values() for move in accepted_moves
    ], loads


def _propagate_labels(
    assignments: DataFrame,
    edges: DataFrame,
    loads: np.ndarray,
    capacity: float,
    max_rounds: int,
) -> tuple[DataFrame, np.ndarray]:
    """Run label propagation, grouping moves by source shard, target, priority and hash bucket."""
    num_buckets = max(1, _MAX_MOVE_BUCKETS // len(loads) ** 2)
    for round_index in range(max_rounds):
        proposals_df = materialize_narrow(
            _propose_moves(assignments, edges, round_index, num_buckets)
        )
        grouped_proposals = proposals_df.filter("target IS NOT NULL").groupBy(
            *_MOVE_GROUP_KEY, "may_move"
        )
        move_groups = grouped_proposals.agg(F.sum("size").alias("size")).collect()
        feasible_moves, _ = _accept_moves(move_groups, loads, capacity)
        if not feasible_moves:
            break
        accepted_moves, loads = _accept_moves(
            [move for move in move_groups if move.may_move], loads, capacity
        )
        accepted_df = from_records(
            assignments.sparkSession,
            [{**move.asDict(), "moved_to": move.target} for move in accepted_moves],
            "shard int, target int, urgency int, lot int, may_move boolean, moved_to int",
        )
        joined_df = proposals_df.join(
            broadcast(accepted_df), [*_MOVE_GROUP_KEY, "may_move"], "left"
        )
        assignments = joined_df.select(
            *_DOCUMENT_COLUMNS, coalesce("moved_to", "shard").alias("shard")
        )
    return assignments, loads


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    num_shards: int,
    slack: float = 0.01,
    max_rounds: int = 10,
) -> DataFrame:
    """Add or replace the columns ``shard`` and ``slot``, the row's zero-based index in its shard.

    ``docs`` has ``doc_id`` and ``size``, and ``links`` has two id columns. No move takes a shard
    more than the fraction ``slack`` above the mean size, so a group too large for one shard is
    split. Slots are assigned in hash order.

    A size that is null or below 1 counts as 1. A row with a null id has no links, and rows with the
    same id share their links; every row gets its own slot. Link direction, duplicate links,
    self-loops and links to unknown ids are ignored. On a tie, a document keeps its current shard.
    Other columns of any name pass through, and empty input returns no rows.

    One row per move group is collected and broadcast; their number depends on ``num_shards``.
    """
    docs = docs.drop("shard", "slot")
    nodes_df = docs.select(
        row_as_struct(docs),
        col("doc_id").cast("long"),
        greatest(col("size").cast("long"), lit(1)).alias("size"),
        xxhash64("doc_id", "size").alias("ticket"),
    )
    symmetric_edges_sql = (
        "stack(2, bigint(a), bigint(b), bigint(b), bigint(a)) AS (doc_id, neighbour)"
    )
    edges_df = links.toDF("a", "b").filter("a != b").selectExpr(symmetric_edges_sql)
    edges_df = materialize_narrow(edges_df.distinct())
    total_size, mean_size = nodes_df.agg(
        zeroifnull(F.sum("size")), zeroifnull(avg("size"))
    ).first()
    degrees_df = edges_df.groupBy("doc_id").agg(count("*").alias("degree"))
    nodes_df = lookup_join(nodes_df, degrees_df, ["doc_id"]).withColumn(
        "linked", isnotnull("degree")
    )
    tiered_df = materialize(_order_by_size_tier(nodes_df, mean_size))

    linked_df, loads = _fill_shards(
        tiered_df.filter("linked"), np.zeros(num_shards, np.int64)
    )
    linked_df, loads = _propagate_labels(
        linked_df, edges_df, loads, total_size / num_shards * (1 + slack), max_rounds
    )
    unlinked_df, _ = _fill_shards(tiered_df.filter("NOT linked"), loads)

    assigned_df = linked_df.unionByName(unlinked_df).withColumn(
        "section", hash_range_bucket(nodes_df, "ticket")
    )
    preceding_count = running_sum(lit(1))
    indexed_df = with_preceding_aggregates(
        assigned_df, ["shard"], "section", ["ticket"], slot=preceding_count
    )
    return indexed_df.select("row.*", "shard", "slot")
