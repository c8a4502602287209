"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, which is materialized as Parquet between stages.
All stages except the last preserve the input columns, regardless of their names, and every stage
returns an empty result for empty input. The last stage writes the sequences and returns the
position of each chunk within them.
"""

from pyspark.sql import DataFrame, SparkSession

from seatledger.llm import recipes
from seatledger.llm.exact_duplicates import drop_exact_duplicates
from seatledger.llm.language import filter_identified_languages
from seatledger.llm.mixing import build_curriculum, word_count
from seatledger.llm.near_duplicates import drop_near_duplicates
from seatledger.operators.frames import ensure_parallelism
from seatledger.session import set_session_arrow_batch_limit, limit_arrow_batch_size
from seatledger.sources.dataset import read_table
from seatledger.sources.scratch import materialize, new_scratch_path


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or have no language with probability > 0.5.

    The model is trained on labelled documents; those with a null ``lang`` are classified too.
    Classification runs lazily when the result is written, so if the session has no Arrow batch
    byte limit of its own, a small one is set and stays in effect after this call.
    """
    set_session_arrow_batch_limit(spark)
    docs = ensure_parallelism(docs)
    return filter_identified_languages(docs, recipes.train_default_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate cluster, plus all rows with null ids."""
    with limit_arrow_batch_size(spark):
        return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the curriculum in training order, sampling each row zero, one or two times.

    A null source is treated as a separate source. Texts without words are never sampled.
    """
    return build_curriculum(recipes.plan_default_mix(docs, word_count())).select(
        "row.*"
    )


def pack_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the packed token id sequences and return each chunk's sequence and offset.

    ``output`` must not already exist and defaults to a ``sequences_*`` scratch directory.
    Duplicate rows are packed once per occurrence, and null text is treated as empty.
    """
    with limit_arrow_batch_size(spark):
        return recipes.write_sequences(
            ensure_parallelism(docs), output or new_scratch_path(spark, "sequences")
        )


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing sequences to ``output``."""
    docs = read_table(spark, sf_dir, "documents")
    with limit_arrow_batch_size(spark):
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize(pack_sequences(spark, docs, sf_dir, output))
