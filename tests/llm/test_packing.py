import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from seatledger.llm import recipes
from seatledger.llm.packing import (
    assemble_sequences,
    chunk_documents,
    assign_chunks_to_sequences,
)
from seatledger.llm.packing_plan import (
    fit_repeats,
    enumerate_full_patterns,
    plan_packing,
)
from seatledger.sources.scratch import get_scratch_root
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text


def test_fit_repeats_satisfies_least_squares_optimality_conditions():
    histogram = np.append(0, np.random.default_rng(0).integers(0, 500, 40)).astype(
        float
    )
    patterns = np.array(list(enumerate_full_patterns(40, 3, 40)))
    design_matrix = np.array(
        [np.bincount(pattern, minlength=41)[1:] for pattern in patterns]
    )
    repeats = fit_repeats(patterns, histogram)
    neg_gradient = design_matrix @ (histogram[1:] - repeats @ design_matrix)
    assert (patterns.sum(axis=1) == 40).all() and len(patterns) == round(43**2 / 12)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 0.01
        and abs(neg_gradient[repeats > 0]).max() < 0.01
    )


@pytest.mark.parametrize("median", [5, 150, 600])
@pytest.mark.parametrize("copies", [1, 10**9])
def test_packing_plan_covers_all_chunks_with_low_padding(median, copies):
    samples = np.random.default_rng(median).lognormal(np.log(median), 1, 4000)
    lengths = samples.astype(int) % 2048 + 1
    histogram = {length: n * copies for length, n in Counter(lengths.tolist()).items()}
    patterns = plan_packing(histogram, 2048)
    packed_counts = Counter()
    for chunk_counts, repeats, padding in patterns:
        assert repeats > 0 and sum(chunk_counts.elements()) == 2048 - padding <= 2048
        packed_counts.update(
            {length: n * repeats for length, n in chunk_counts.items()}
        )
    assert packed_counts == histogram
    assert (
        sum(pattern.repeats for pattern in patterns)
        <= 1.01 * lengths.sum() * copies / 2048 + 1
    )


def test_rejects_chunk_exceeding_capacity():
    with pytest.raises(ValueError):
        plan_packing({9: 1}, 8)


def test_packed_sequences_round_trip_token_ids(spark, many_partitions):
    vocabulary = recipes.byte_vocabulary()
    capacity = 300
    exact_fits = [(900 + n, " a" * (n * capacity - 1)) for n in (1, 2)]
    rows = [
        *EDGE_CASE_ROWS,
        *exact_fits,
        *((n, generate_text(n, n % 130)) for n in range(200, 600)),
    ]
    chunks_df = chunk_documents(
        documents(spark, rows, clashing=True), vocabulary, capacity
    )
    assigned_df = assign_chunks_to_sequences(
        chunks_df.selectExpr("*", "1 AS rank", "2 AS offset", "3 AS row"), capacity
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(assigned_df).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(len(row.ids) <= 4 * capacity for row in sequences.values())

    actual = Counter()
    for chunk in assigned_df.collect():
        ids = np.frombuffer(
            sequences[chunk.sequence_id].ids, "<u4", chunk.length, 4 * chunk.offset
        )
        actual[chunk.doc_id, chunk.piece, chunk.start, tuple(ids)] += 1
    expected = Counter()
    tokenizer = Tokenizer.from_file(vocabulary.path)
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        ends = sorted(range(len(ids), 0, -capacity))
        for chunk, (start, end) in enumerate(zip([0, *ends], ends)):
            expected[doc_id, chunk, start, tuple(ids[start:end])] += 1
    assert actual == expected
    total_tokens = sum(len(ids) for *_, ids in expected.elements())
    assert sum(len(row.ids) for row in sequences.values()) == 4 * total_tokens


def test_pipeline_writes_sequences_matching_manifest(spark):
    texts = {n: generate_text(n, 3000 if n == 1 else n) for n in range(60)}
    scratch_dir = Path(get_scratch_root(spark))
    existing_dirs = set(scratch_dir.glob("sequences_*"))
    manifest_df = corpus_pipeline.pack_sequences(
        spark, documents(spark, texts.items()), ""
    )
    (output_dir,) = set(scratch_dir.glob("sequences_*")) - existing_dirs
    sequences = dict(
        spark.read.parquet(str(output_dir)).select("sequence_id", "ids").collect()
    )

    ids_by_doc = {n: [] for n in texts}
    for chunk in manifest_df.orderBy("piece").collect():
        ids = np.frombuffer(
            sequences[chunk.sequence_id], "<u4", chunk.length, 4 * chunk.offset
        )
        assert zlib.crc32(ids) == chunk.ids_crc32
        ids_by_doc[chunk.doc_id] += ids.tolist()
    tokenizer = Tokenizer.from_file(recipes.byte_vocabulary().path)
    for n, text in texts.items():
        assert ids_by_doc[n] == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            0,
        ]
    assert sum(map(len, sequences.values())) == 4 * sum(map(len, ids_by_doc.values()))


def test_write_sequences_does_not_materialize_intermediate_token_ids(spark, tmp_path):
    docs = documents(
        spark,
        [*EDGE_CASE_ROWS, *((n, generate_text(n, 40 * n)) for n in range(20, 90))],
    )
    scratch_dir = Path(get_scratch_root(spark))
    existing_files = set(scratch_dir.glob("step_*/*.parquet"))
    manifest = recipes.write_sequences(docs, str(tmp_path / "out")).collect()
    scratch_bytes = sum(
        file.stat().st_size
        for file in set(scratch_dir.glob("step_*/*.parquet")) - existing_files
    )
    total_tokens = sum(chunk.length for chunk in manifest)
    assert scratch_bytes < total_tokens / 2

    output_rows = spark.read.parquet(str(tmp_path / "out")).collect()
    assert sum(len(row.ids) for row in output_rows) == 4 * total_tokens
    sequences = {row.sequence_id: row for row in output_rows}
    actual = Counter()
    for chunk in manifest:
        row = sequences[chunk.sequence_id]
        assert (chunk.doc_id, chunk.offset) in zip(row.doc_ids, row.offsets)
        actual[
            chunk.doc_id, chunk.piece, row.ids[4 * chunk.offset :][: 4 * chunk.length]
        ] += 1
    chunks_df = chunk_documents(
        docs, recipes.byte_vocabulary(), recipes.SEQUENCE_LENGTH
    )
    assert actual == Counter(
        map(tuple, chunks_df.select("doc_id", "piece", "ids").collect())
    )
