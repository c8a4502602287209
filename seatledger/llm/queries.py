"""Predefined corpus queries over a dataset directory, each a function of ``(spark, data_dir)``."""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_list,
    concat_ws,
    crc32,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from seatledger.llm import recipes
from seatledger.llm.arrays import to_ragged_array
from seatledger.llm.embedding_duplicates import find_embedding_duplicates
from seatledger.llm.exact_duplicates import find_exact_duplicates
from seatledger.llm.frames import Columns, map_batches, text_or_empty
from seatledger.llm.language import identify_languages
from seatledger.llm.mixing import build_curriculum, word_count
from seatledger.llm.near_duplicates import find_near_duplicates
from seatledger.llm.secret_scan import INFERRED_KIND, RULES, scan_secrets
from seatledger.llm.sharding import assign_shards, build_edges_by_key
from seatledger.llm.token_counts import count_tokens
from seatledger.llm.token_store import TokenStore
from seatledger.operators.frames import ensure_parallelism
from seatledger.sources.dataset import read_table
from seatledger.sources.scratch import materialize, new_scratch_path


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, with a third of them held out from training."""
    docs = _read_documents(spark, data_dir)
    predictions = identify_languages(docs, recipes.train_default_language_model(docs))
    return predictions.select(
        "doc_id", recipes.is_held_out().alias("held_out"), "lang_pred", "score"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, co-locating identical texts."""
    text = text_or_empty()
    docs = materialize(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            (octet_length(text).cast("long") + 1).alias("size"),
            crc32(text).alias("text_crc32"),
            xxhash64(text).alias("text_hash"),
        )
    )
    edges = build_edges_by_key(docs, "text_hash")
    return assign_shards(docs.drop("text_hash"), edges, recipes.NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate cluster of each document."""
    return find_near_duplicates(_read_documents(spark, data_dir))


def _format_spans(spans: Column) -> Column:
    """Format the full matches as ``kind:start:end``, sorted by start and then by rule order."""
    kinds = lit([*(rule.kind for rule in RULES), INFERRED_KIND])

    def to_sortable_entry(span: Column) -> Column:
        text = concat_ws(":", span.kind, span.match_start, span.end)
        return struct(
            span.match_start, array_position(kinds, span.kind), text.alias("text")
        )

    return array_join(sort_array(transform(spans, to_sortable_entry))["text"], ",")


def _count_spans_of_kind(kind: str) -> Column:
    matching_spans = F.filter("spans", lambda span: span.kind == kind)
    return size(matching_spans).cast("long").alias(f"n_{kind}")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials in each document, using the rules and formats learned from their matches."""
    rule_spans = F.filter("spans", lambda span: span.kind != INFERRED_KIND)
    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(_count_spans_of_kind(rule.kind) for rule in RULES),
        sha2(_format_spans(rule_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document, or chunk of a long one, in 2,048-token sequences."""
    return recipes.build_packing_manifest(_read_documents(spark, data_dir))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity 0.9 or higher, and its representative."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and its positions in the sorted curriculum."""
    # Ids may be null or duplicated, so samples join back to their document on a surrogate key.
    doc_sizes = _read_documents(spark, data_dir).select(
        "doc_id",
        "source",
        word_count().alias("size"),
        monotonically_increasing_id().alias("no"),
    )
    plan = materialize(recipes.plan_default_mix(materialize(doc_sizes), col("size")))
    # Materialize, because Spark would optimize away a sort that only feeds an aggregate.
    curriculum = materialize(build_curriculum(plan))
    sample_stats = curriculum.groupBy("row.no").agg(
        F.sum("row.size").alias("taken"),
        sort_array(collect_list("position")).alias("positions"),
    )
    docs = plan.select("row.doc_id", "row.no", "size", "source_size", "target")
    return docs.join(sample_stats, "no", "left").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "coalesce(positions, array()) AS positions",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def paragraph_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each paragraph of each document."""
    return count_tokens(
        _read_documents(spark, data_dir), recipes.byte_vocabulary()
    ).drop("name")


def _compute_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        ids, offsets = to_ragged_array(batch["ids"])
        ids = ids.astype("<i4", copy=False)
        yield {
            "doc_id": batch["doc_id"],
            "start": batch["start"],
            "n_tokens": offsets[1:] - offsets[:-1],
            "ids_crc32": [
                zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)
            ],
        }


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip token ids through ORC and return each document's offset, length and checksum."""
    store = TokenStore(spark, new_scratch_path(spark, "token_store"))
    store.write(read_table(spark, data_dir, "documents"), recipes.word_vocabulary())
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_batches(store.read(), _compute_checksums, schema)
