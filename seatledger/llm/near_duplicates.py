"""Near-duplicate detection by weighted Jaccard similarity of bags of word shingles.

1. Compute a BagMinHash signature for each text and split it into LSH bands. Identical texts are
   deduplicated before the next step.
2. Texts that match in a band share a bucket. Each is verified against the text with the bucket's
   smallest id, which links a cluster of any size with a linear number of comparisons.
3. If a bucket still spans several clusters, cross-cluster pairs are verified in tiles of bounded
   size. Bucket size is not capped, so no candidate edge is lost.

Verification is exact and uses the full bags. With the default 25 bands of 5 slots, a pair at
similarity 0.8 fails to share a bucket once in 20,000 times, and a pair at 0.9 once in five billion.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bitwise_not,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    max_by,
    pmod,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from seatledger.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    to_ragged_array,
    ragged_row_indices,
    run_lengths,
)
from seatledger.llm.bagminhash import build_shingle_bags, compute_signatures
from seatledger.llm.bloom import BloomFilter
from seatledger.llm.frames import (
    Columns,
    select_id_and_text,
    replicate_to_tiles,
    map_groups,
    map_text_batches,
    split_tile,
    row_as_struct,
)
from seatledger.operators.components import (
    connected_components,
    merge_component_labels,
    with_component,
)
from seatledger.operators.frames import union_all
from seatledger.operators.joins import lookup_join, anti_join
from seatledger.sources.scratch import materialize, materialize_narrow

_BATCH_BYTES = 512 << 10
_TEXTS_PER_BLOCK = 1024
_SHINGLES_PER_PRODUCT = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    slots_per_band: int = 5
    shingles_per_block: int = 1 << 20


def _compute_fingerprints(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``doc_id``, the text ``digest`` and ``buckets`` (one per band, empty if no words)."""

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        bags = build_shingle_bags(batch["text"], config.shingle_words)
        has_words = np.diff(bags.bounds) > 0
        signatures = compute_signatures(bags, config.bands * config.slots_per_band)[
            has_words
        ]
        buckets = (
            signatures.reshape(-1, config.slots_per_band).sum(axis=1).view(np.int64)
        )
        return {
            "doc_id": batch["doc_id"],
            "digest": batch["digest"],
            "buckets": to_list_array(
                buckets, lengths_to_offsets(has_words * config.bands)
            ),
        }

    hashed = texts.withColumn("digest", unhex(sha2("text", 256)))
    schema = "doc_id long, digest binary, buckets array<long>"
    return materialize(
        map_text_batches(hashed, fingerprint_batch, schema, _BATCH_BYTES)
    )


def _find_candidate_pairs(fingerprints: DataFrame) -> DataFrame:
    """Pair each ``bucket``'s smallest id (``first``) with its other distinct texts (``node``)."""
    distinct_texts = fingerprints.groupBy("digest", "buckets").agg(
        F.min("doc_id").alias("node")
    )
    members = distinct_texts.dropna().select("node", explode("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        F.min("node").alias("first"), count("*").alias("n")
    )
    candidates = lookup_join(
        members, bucket_stats.filter("n > 1").drop("n"), ["bucket"], "inner"
    )
    return materialize_narrow(candidates.filter("node != first"))


def _build_candidate_bags(
    texts: DataFrame, pairs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``node``, ``bag`` and ``size`` for texts in ``pairs``, without shuffling the rest."""

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        values, offsets = build_shingle_bags(
            batch["text"], config.shingle_words
        ).occurrences()
        return {
            "node": batch["doc_id"],
            "bag": to_list_array(values, offsets),
            "size": np.diff(offsets),
        }

    candidate_ids = pairs.select(explode(array("node", "first")).alias("doc_id"))
    prefiltered, _ = BloomFilter.of(candidate_ids, col("doc_id")).split(
        texts, col("doc_id")
    )
    candidate_texts = prefiltered.join(
        candidate_ids.distinct(), "doc_id", "left_semi"
    ).distinct()
    schema = "node long, bag array<long>, size long"
    return materialize(
        map_text_batches(candidate_texts, shingle_batch, schema, _BATCH_BYTES)
    )


def _verify_pairs(pairs: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs that meet the similarity threshold. AQE handles skew on ``first``."""
    pairs_with_bags = pairs.join(bags, "node").join(
        bags.toDF("first", "first_bag", "first_size"), "first"
    )
    overlap = size(array_intersect("bag", "first_bag"))
    min_overlap = (col("size") + col("first_size")) * _min_overlap_ratio(threshold)
    return pairs_with_bags.filter(overlap >= min_overlap).select("node", "first")


def _min_overlap_ratio(threshold: float) -> float:
    """Return the required overlap as a fraction of the combined size, less a rounding tolerance."""
    return threshold / (1 + threshold) * (1 - 1e-12)


def _find_unresolved_members(
    candidates: DataFrame, clusters: DataFrame, bags: DataFrame
) -> DataFrame:
    """Return ``home``, ``node``, ``component`` and ``size`` for buckets spanning several clusters.

    ``home`` is the bucket's largest cluster. Buckets with the same ``home`` are compared as one
    group, since they contain mostly the same texts.
    """
    members = with_component(candidates, clusters)
    largest_cluster = max_by(
        "component", struct("count", bitwise_not("component"))
    ).alias("home")
    buckets = members.groupBy("bucket", "component").count().groupBy("bucket")
    buckets = buckets.agg(largest_cluster, count("*").alias("classes")).filter(
        "classes > 1"
    )
    unresolved = lookup_join(members, buckets, ["bucket"], "inner").select(
        "home", "node", "component"
    )
    return materialize_narrow(
        unresolved.distinct().join(bags.select("node", "size"), "node")
    )


def _block_counts(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Count the blocks needed by each ``home`` group that does not fit in a single block.

    ``blocks`` is the total, of which ``guest_blocks`` hold the texts outside the ``home`` cluster.
    """
    load = col("size") / config.shingles_per_block + 1 / _TEXTS_PER_BLOCK
    is_guest = col("component") != col("home")
    guest_blocks, home_blocks = (
        ceil(F.sum(load * mask.cast("int"))) for mask in (is_guest, ~is_guest)
    )
    counts = members.groupBy("home").agg(
        guest_blocks.alias("guest_blocks"),
        (guest_blocks + home_blocks).alias("blocks"),
        F.sum(load).alias("load"),
    )
    return counts.filter("load > 1").drop("load")


def _prune_candidates(
    members: DataFrame, bags: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Prune candidates from oversized ``home`` groups, such as texts that only share boilerplate.

    A text can only match one in another cluster if enough of its shingles occur in other clusters
    of those groups. This check runs in linear time and never discards a true match.
    """
    oversized_groups = materialize_narrow(_block_counts(members, config))
    if oversized_groups.isEmpty():
        return members
    oversized_members = lookup_join(members, oversized_groups, ["home"], "left_semi")
    candidates = oversized_members.drop("home").distinct()
    shingles = candidates.join(bags, ["node", "size"]).withColumn(
        "shingle", explode("bag")
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        expr("min(component) < max(component) AS crosses")
    )
    overlaps = lookup_join(
        shingles, shingle_flags.filter("crosses"), ["shingle"]
    ).groupBy("node", "size")
    overlaps = overlaps.agg((count("crosses") / col("size")).alias("share"))
    below_threshold = overlaps.filter(col("share") < config.threshold)
    other_members = lookup_join(members, oversized_groups, ["home"], "left_anti")
    return materialize_narrow(
        anti_join(oversized_members, below_threshold, ["node", "size"]).union(
            other_members
        )
    )


def _compute_overlaps(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute cross-cluster overlaps of left and right bags by multiplying incidence matrices."""
    shingles, offsets = to_ragged_array(tile["bag"])
    order = shingles.argsort()
    rows = ragged_row_indices(np.diff(offsets))[order]
    _, counts = run_lengths(shingles[order])
    clusters = np.asarray(tile["component"])[rows]
    run_starts = lengths_to_offsets(counts)[:-1]
    is_cross_cluster = np.minimum.reduceat(clusters, run_starts) < np.maximum.reduceat(
        clusters, run_starts
    )
    rows = rows[is_cross_cluster.repeat(counts)]
    columns = ragged_row_indices(counts[is_cross_cluster])

    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, is_cross_cluster.sum(), _SHINGLES_PER_PRODUCT):
        chunk = slice(*np.searchsorted(columns, [start, start + _SHINGLES_PER_PRODUCT]))
        incidence = np.zeros((len(tile), _SHINGLES_PER_PRODUCT), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        overlaps += incidence[left] @ incidence[right].T
    return overlaps


def _find_tile_edges(tile: pa.Table, threshold: float) -> Columns:
    """Return one edge for each cluster in the tile that merges into a cluster with a smaller id."""
    left, right = split_tile(tile)
    sizes = np.asarray(tile["size"])
    min_overlap = (sizes[left, None] + sizes[right]) * _min_overlap_ratio(threshold)
    rows, columns = np.nonzero(_compute_overlaps(tile, left, right) >= min_overlap)
    clusters, labels = np.unique(np.asarray(tile["component"]), return_inverse=True)
    roots = merge_component_labels(
        np.arange(len(clusters)), labels[left[rows]], labels[right[columns]]
    )
    is_merged = clusters != clusters[roots]
    return {"node": clusters[is_merged], "component": clusters[roots][is_merged]}


def _find_cross_cluster_edges(
    members: DataFrame, bags: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare each text outside the ``home`` cluster with all texts in its group.

    Texts in the ``home`` cluster are never paired with each other.
    """
    with_counts = lookup_join(members, _block_counts(members, config), ["home"])
    in_home_block = isnotnull("blocks") & (col("component") == col("home"))
    guest_blocks = coalesce("guest_blocks", lit(1))
    total_blocks = coalesce("blocks", lit(1))
    node_hash = xxhash64("node")
    home_block = guest_blocks + pmod(node_hash, total_blocks - guest_blocks)
    with_blocks = with_counts.select(
        *members.columns,
        when(in_home_block, home_block)
        .otherwise(pmod(node_hash, guest_blocks))
        .alias("block"),
        when(in_home_block, guest_blocks).otherwise(total_blocks).alias("partners"),
    )
    with_bags = with_blocks.filter("partners > 0").join(bags, ["node", "size"])
    return map_groups(
        replicate_to_tiles(with_bags, col("partners")),
        ["home", "low", "high"],
        partial(_find_tile_edges, threshold=config.threshold),
        "node long, component long",
    )


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for each input row.

    A cluster is a connected component of near duplicates. Its ``class_id`` is its smallest id,
    which is also the document that is kept. Null text is treated as empty, and a text without
    words matches only identical texts. Rows that share an id count as one document, linked through
    any of its texts. A row with a null id is not matched: it gets a null cluster of size 1 and is
    kept. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    texts = select_id_and_text(docs)
    fingerprints = _compute_fingerprints(texts, config)
    candidates = _find_candidate_pairs(fingerprints)
    pairs = materialize_narrow(candidates.select("node", "first").distinct())
    bags = _build_candidate_bags(texts, pairs, config)
    clusters = connected_components(_verify_pairs(pairs, bags, config.threshold))
    members = _prune_candidates(
        _find_unresolved_members(candidates, clusters, bags), bags, config
    )
    clusters = connected_components(
        clusters.union(_find_cross_cluster_edges(members, bags, config))
    )

    digests = fingerprints.select(
        "doc_id", expr("if(doc_id IS NULL, NULL, digest) AS digest")
    )
    digest_groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("node"), count("*").alias("n")
    )
    nodes = lookup_join(digests, digest_groups.filter("n > 1"), ["digest"])
    nodes = nodes.select("doc_id", coalesce("node", "doc_id").alias("node"))
    assignments = with_component(nodes, clusters).selectExpr(
        "doc_id", "component AS class_id"
    )
    assignments = materialize_narrow(assignments)
    cluster_sizes = assignments.groupBy("class_id").count().filter("count > 1")
    return lookup_join(assignments, cluster_sizes, ["class_id"]).selectExpr(
        "doc_id",
        "class_id",
        "coalesce(count, 1) AS class_size",
        "doc_id <=> class_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one document per cluster, with all its columns and one row per distinct text.

    A Bloom filter on the ids that have duplicates keeps nearly all other rows out of the shuffle.
    """
    duplicates = find_near_duplicates(docs, config).filter("class_size > 1")
    keep_flags = materialize_narrow(
        duplicates.groupBy("doc_id").agg(bool_or("kept").alias("kept"))
    )
    rows = docs.select(row_as_struct(docs), col("doc_id").cast("long"))
    candidates, unique_rows = BloomFilter.of(keep_flags, col("doc_id")).split(
        rows, col("doc_id")
    )
    flagged = lookup_join(candidates, keep_flags, ["doc_id"])
    representatives = flagged.filter("kept").withColumn(
        "text_hash", xxhash64("row.text")
    )
    representatives = representatives.dropDuplicates(["doc_id", "text_hash"])
    return union_all(
        [unique_rows, flagged.filter("kept IS NULL"), representatives]
    ).select("row.*")
