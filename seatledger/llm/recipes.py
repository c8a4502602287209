"""Default parameters shared by the predefined queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32

from seatledger.llm.encoding import Vocabulary
from seatledger.llm.language import LanguageModel, train_language_model
from seatledger.llm.mixing import plan_mix, schedules_round_robin
from seatledger.llm.packing import (
    chunk_documents,
    reencode_and_assemble_sequences,
    ids_digest,
    assign_chunks_to_sequences,
)

SEQUENCE_LENGTH = 2048
NUM_SHARDS = 16

# Source weights start equal and diverge, averaging 3, 1 and 2 over the training run.
SCHEDULES = ((2, 4), (2, 0), (2, 2))


def byte_vocabulary() -> Vocabulary:
    return Vocabulary.named("byte_bpe_50k.json", end_id=0)


def word_vocabulary() -> Vocabulary:
    return Vocabulary.named("word_bpe_49k.json", end_id=1)


def is_held_out() -> Column:
    """Flag the third of all documents reserved for evaluation and excluded from training."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_default_language_model(docs: DataFrame) -> LanguageModel:
    return train_language_model(docs.filter(~is_held_out()))


def plan_default_mix(docs: DataFrame, size: Column) -> DataFrame:
    """Plan a mix of 1.5 times the corpus size, with at most two epochs per source."""
    return plan_mix(
        docs, schedules_round_robin(*SCHEDULES), size, budget=1.5, max_epochs=2
    )


def _chunk_with_checksums(docs: DataFrame) -> DataFrame:
    chunks = chunk_documents(docs, byte_vocabulary(), SEQUENCE_LENGTH)
    return chunks.withColumn("ids_crc32", crc32("ids"))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each chunk's position in a training sequence, with a checksum instead of its ids."""
    return assign_chunks_to_sequences(
        _chunk_with_checksums(docs).drop("ids"), SEQUENCE_LENGTH
    )


def write_sequences(docs: DataFrame, output_dir: str) -> DataFrame:
    """Write the training sequences to a new Parquet directory and return their manifest."""
    chunks = _chunk_with_checksums(docs).withColumn("digest", ids_digest()).drop("ids")
    assigned_chunks = assign_chunks_to_sequences(chunks, SEQUENCE_LENGTH)
    sequences = reencode_and_assemble_sequences(
        docs, assigned_chunks, byte_vocabulary(), SEQUENCE_LENGTH
    )
    sequences.write.parquet(output_dir, compression="zstd")
    return assigned_chunks.drop("digest")
