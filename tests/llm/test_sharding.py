import random
from collections import Counter, defaultdict

from pyspark.sql.functions import length

from seatledger.llm.sharding import assign_shards, build_edges_by_key
from tests.helpers import collect_records
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, documents


def loads(rows):
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
        sizes[row["shard"]] += row["size"] or 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_groups_are_colocated_unless_they_exceed_shard_capacity(spark, many_partitions):
    rng = random.Random(0)
    texts = ["h" * 100] * 1000 + [f"{n % 100:>100}" for n in range(300)]
    texts += [f"{n:<{rng.randint(5, 200)}}" for n in range(1700)]
    rng.shuffle(texts)
    docs = documents(spark, enumerate(texts)).withColumn("size", length("text"))
    rows = collect_records(assign_shards(docs, build_edges_by_key(docs, "text"), 8))
    sizes = loads(rows)
    assert sorted(row["doc_id"] for row in rows) == list(range(3000))
    assert (
        sorted(sizes) == list(range(8))
        and max(sizes.values()) <= 1.011 * sizes.total() / 8
    )
    shards_by_text = defaultdict(Counter)
    for row in rows:
        shards_by_text[row["text"]][row["shard"]] += 1
    assert max(shards_by_text.pop("h" * 100).values()) > 300
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def test_label_propagation_has_low_edge_cut_on_community_graph(spark):
    rng = random.Random(1)
    edges = [
        (n, n // 25 * 25 + rng.randrange(25)) for n in range(1000) for _ in range(5)
    ]
    docs = spark.range(1000).selectExpr("id AS doc_id", "10 AS size")
    rows = collect_records(
        assign_shards(docs, spark.createDataFrame(edges, "a int, b int"), 4, slack=0.05)
    )
    shard_by_doc = {row["doc_id"]: row["shard"] for row in rows}
    assert max(loads(rows).values()) <= 1.05 * 2500
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) < 0.15 * len(edges)


def test_assigns_a_slot_to_every_row_for_edge_case_input(spark):
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True).withColumn(
        "size", length("text") % 50
    )
    edges = [(7, 8), (8, 7), (7, 7), (None, 7), (100, 99_999), (2**63 - 1, -(2**63))]
    rows = collect_records(
        assign_shards(docs, spark.createDataFrame(edges, "a long, b long"), 3, slack=2)
    )
    assert Counter(tuple(row.values())[:4] for row in rows) == Counter(EDGE_CASE_ROWS)
    assert set(loads(rows)) <= {0, 1, 2}
    assert (
        len({row["shard"] for row in rows if row["doc_id"] in (2**63 - 1, -(2**63))})
        == 1
    )
    assert all(
        row[name] == name
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name != "size"
    )
