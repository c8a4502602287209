"""Pack documents into fixed-capacity sequences using patterns of chunk lengths.

Apply ``chunk_documents``, ``assign_chunks_to_sequences`` and ``assemble_sequences`` in that order.
Token ids are encoded as binary values of little-endian unsigned 32-bit integers. To save scratch
space, assign the chunks without their ids, then use ``reencode_and_assemble_sequences`` to
recompute and assemble them.
"""

import hashlib
import zlib
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    raise_error,
    sha2,
    struct,
    substring,
    unhex,
)

from seatledger.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    ragged_row_indices,
)
from seatledger.llm.encoding import BATCH_BYTES, Vocabulary
from seatledger.llm.frames import (
    Columns,
    select_id_and_text,
    map_batches,
    map_text_batches,
)
from seatledger.llm.packing_plan import PackingPattern, plan_packing
from seatledger.operators.frames import from_records
from seatledger.operators.ordering import with_global_row_number
from seatledger.sources.scratch import materialize

_PLACEMENT_SCHEMA = "length long, first_rank long, end_rank long, first_sequence long, each long, offset long"
_DIGEST_BYTES = 12
_ID_BYTES = 4


def _chunk_batch(
    batch: pa.RecordBatch, vocabulary: Vocabulary, capacity: int
) -> Columns:
    ids, offsets = vocabulary.encode(batch["text"])
    doc_lengths = np.diff(offsets)
    chunk_counts = -(-doc_lengths // capacity)
    rows = ragged_row_indices(chunk_counts)
    chunk_index = concat_ranges(0, chunk_counts)
    end = doc_lengths[rows] - (chunk_counts[rows] - 1 - chunk_index) * capacity
    start = np.maximum(end - capacity, 0)
    return {
        "doc_id": batch["doc_id"].take(rows),
        "piece": chunk_index,
        "start": start,
        "length": end - start,
        "ids": to_binary_array(ids, lengths_to_offsets(end - start)),
    }


def chunk_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize texts into chunks with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Only documents longer than ``capacity`` are split. The first chunk holds the remainder and the
    others are full. Null text is treated as empty and yields a chunk with only the end id, or no
    chunk if the vocabulary has none. Every row is tokenized, including duplicates and rows with a
    null id. Other columns are ignored, and empty input returns no rows.
    """
    schema = "doc_id long, piece int, start long, length long, ids binary"
    chunk_fn = partial(_chunk_batch, vocabulary=vocabulary, capacity=capacity)
    return map_text_batches(select_id_and_text(docs), chunk_fn, schema, BATCH_BYTES)


def _build_placements(
    patterns: Sequence[PackingPattern], histogram: Mapping[int, int]
) -> list[dict]:
    """Return the range of chunk ranks assigned to each length in each pattern."""
    lengths = sorted(histogram)
    next_rank = dict(
        zip(lengths, lengths_to_offsets([histogram[n] for n in lengths]).tolist())
    )
    placements, sequence_id = [], 0
    for pattern in patterns:
        offset = 0
        for length, per_sequence in pattern.pieces.items():
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * pattern.repeats
            placements.append(
                {
                    "length": length,
                    "first_rank": first_rank,
                    "end_rank": next_rank[length],
                    "first_sequence": sequence_id,
                    "each": per_sequence,
                    "offset": offset,
                }
            )
            offset += per_sequence * length
        sequence_id += pattern.repeats
    return placements


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int, depth: int = 3
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, replacing any existing columns with those names.

    Only the length histogram, at most ``capacity`` rows, is collected. Chunks are ranked by a
    range sort on length and id, which spreads a frequent length over many tasks, and each rank
    maps to a position in the plan. The plan is broadcast, and its size depends only on the capacity.

    Sequences are numbered from 0 in pattern order, so shuffle them before training. To follow a
    curriculum, pack each phase separately. Chunks that tie in the sort get distinct positions.
    """
    chunks = chunks.drop("sequence_id", "offset")
    rows = materialize(
        chunks.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("serial")
        )
    )
    histogram = dict(rows.groupBy("row.length").count().collect())
    plan = _build_placements(plan_packing(histogram, capacity, depth), histogram)
    placements = from_records(chunks.sparkSession, plan, _PLACEMENT_SCHEMA)

    ranked = with_global_row_number(
        rows, ["row.length", "row.doc_id", "row.piece", "serial"], "rank"
    )
    join_condition = expr(
        "row.length = length AND first_rank <= rank AND rank < end_rank"
    )
    return ranked.join(broadcast(placements), join_condition).selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div each AS sequence_id",
        "offset + (rank - first_rank) % each * length AS offset",
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``ids``, and chunk ``doc_ids`` and ``offsets``.

    Each aggregation group holds at most one sequence's worth of tokens.
    """
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    grouped = assigned_chunks.groupBy("sequence_id").agg(sorted_chunks.alias("parts"))
    return grouped.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def ids_digest() -> Column:
    """Hash a chunk's ``ids`` to identify it, even when different texts share a ``doc_id``."""
    return unhex(substring(sha2("ids", 256), 1, 2 * _DIGEST_BYTES))


def _compress_ids(ids: bytes) -> bytes:
    """Byte-shuffle and compress the ids. Grouping by significance puts the zero high bytes together."""
    return zlib.compress(
        np.frombuffer(ids, np.uint8).reshape(-1, _ID_BYTES).T.tobytes(), 1
    )


def _decompress_ids(compressed: bytes) -> bytes:
    """Decompress the ids of one or more concatenated compressed chunks."""
    ids = []
    while compressed:
        decompressor = zlib.decompressobj()
        byte_planes = np.frombuffer(
            decompressor.decompress(compressed), np.uint8
        ).reshape(_ID_BYTES, -1)
        ids.append(np.stack(byte_planes, axis=1).tobytes())
        compressed = decompressor.unused_data
    return b"".join(ids)


def reencode_and_assemble_sequences(
    docs: DataFrame, assigned_chunks: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Like ``assemble_sequences``, for chunks of ``docs`` with their ``ids_digest`` as ``digest``.

    The texts are re-encoded, so their ids are never stored and are shuffled in compressed form.
    A full chunk is already a sequence and skips the aggregation shuffle. The job fails if a chunk
    is no longer present in ``docs``.
    """

    def encode_and_compress(batch: pa.RecordBatch) -> Columns:
        chunks = _chunk_batch(batch, vocabulary, capacity)
        ids = chunks["ids"].to_pylist()
        return {
            "doc_id": chunks["doc_id"],
            "digest": [hashlib.sha256(chunk).digest()[:_DIGEST_BYTES] for chunk in ids],
            "ids": list(map(_compress_ids, ids)),
        }

    def decompress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        max_rows = max(BATCH_BYTES // (capacity * _ID_BYTES), 1)
        for batch in batches:
            for sub_batch in (
                batch[start : start + max_rows]
                for start in range(0, len(batch), max_rows)
            ):
                columns = dict(zip(sub_batch.column_names, sub_batch.columns))
                yield {
                    **columns,
                    "ids": list(map(_decompress_ids, sub_batch["ids"].to_pylist())),
                }

    # A struct join key is null-safe: null ids compare equal inside it.
    join_key = struct("doc_id", "digest").alias("key")
    schema = "doc_id long, digest binary, ids binary"
    encoded = map_text_batches(
        select_id_and_text(docs), encode_and_compress, schema, BATCH_BYTES
    ).select(join_key, "ids")
    with_ids = (
        assigned_chunks.select(join_key, "doc_id", "length", "sequence_id", "offset")
        .join(encoded.dropDuplicates(["key"]).hint("merge"), "key", "left")
        .withColumn(
            "ids", coalesce("ids", raise_error("the documents changed while packing"))
        )
    )
    is_full = col("length") == capacity
    full_chunks = with_ids.filter(is_full).select(
        "sequence_id", "ids", array("doc_id"), array("offset")
    )
    sequences = assemble_sequences(with_ids.filter(~is_full)).union(full_chunks)
    schema = "sequence_id long, ids binary, doc_ids array<long>, offsets array<long>"
    return map_batches(sequences, decompress_batches, schema)
