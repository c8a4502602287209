"""Test that the pipeline sends a partition of long synthetic texts to Python in small batches."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf

import corpus_pipeline
from seatledger.llm import recipes
from tests.helpers import ARROW_BATCH_BYTES_CONF, get_max_batch_bytes


@pytest.fixture
def docs(spark, settings):
    """Return 10 MB of text in one partition, with the session's Arrow batch byte limit unset."""
    settings({ARROW_BATCH_BYTES_CONF: "64m"})
    spark.conf.unset(ARROW_BATCH_BYTES_CONF)
    return spark.range(0, 100, 1, 1).selectExpr(
        "id AS doc_id",
        "concat(id, repeat(' word', 20000)) AS text",
        "string(NULL) AS lang",
    )


def test_batch_limit_still_applies_when_language_filter_output_is_evaluated(
    spark, docs
):
    batch_bytes_udf = arrow_udf(
        lambda texts: pa.array([texts.nbytes] * len(texts)), "long"
    )
    filtered_df = corpus_pipeline.filter_by_language(spark, docs, "").repartition(1)
    sizes = [size for (size,) in filtered_df.select(batch_bytes_udf("text")).collect()]
    assert len(sizes) == 100
    assert max(sizes) < 3 << 20


@pytest.mark.parametrize(
    "stage, module, operator",
    [
        (corpus_pipeline.remove_near_copies, corpus_pipeline, "drop_near_duplicates"),
        (corpus_pipeline.pack_sequences, recipes, "write_sequences"),
    ],
)
def test_downstream_stages_limit_batch_size(
    spark, docs, monkeypatch, stage, module, operator
):
    monkeypatch.setattr(module, operator, lambda *_: get_max_batch_bytes(docs))
    assert stage(spark, docs, "") < 3 << 20
    assert spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None


def test_preserves_explicit_session_batch_limit(spark, docs):
    spark.conf.set(ARROW_BATCH_BYTES_CONF, "32m")
    corpus_pipeline.filter_by_language(spark, docs, "")
    assert spark.conf.get(ARROW_BATCH_BYTES_CONF) == "32m"
