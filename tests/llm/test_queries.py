"""Test the built-in corpus queries and the pipeline on sample and empty tables."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from seatledger.llm import queries, queries_sql, recipes
from seatledger.sources.scratch import materialize
from tests.helpers import assert_rows, collect_records
from tests.llm.corpus import EDGE_CASE_ROWS, documents, mutate_text, generate_text
from tests.llm.test_secret_scan import find_rule_spans

PIECES_SCHEMA = "piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint"
COLUMNS_AFTER_ID = {
    queries.document_languages: "held_out:boolean,lang_pred:string,score:double",
    queries.document_shards: (
        "size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int"
    ),
    queries.near_duplicates: "class_id:bigint,class_size:bigint,kept:boolean",
    queries.secret_spans: (
        "n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string"
    ),
    queries.packed_sequences: PIECES_SCHEMA,
    queries.embedding_duplicates: "n_links:bigint,component_id:bigint,kept:boolean",
    queries.source_mix: (
        "size:bigint,source_size:bigint,target:double,taken:bigint,positions:array<double>"
    ),
    queries.exact_duplicates: "keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string",
    queries.paragraph_token_counts: (
        "section:int,start:bigint,end:bigint,n_tokens:bigint,n_crossing:bigint,doc_tokens:bigint"
    ),
    queries.stored_token_ids: "start:bigint,n_tokens:bigint,ids_crc32:bigint",
    corpus_pipeline.run: PIECES_SCHEMA,
}


@pytest.fixture
def beside_documents(spark, sample):
    docs = pd.read_parquet(f"{sample.folder}/documents.parquet").sort_values("doc_id")
    return lambda query: docs.merge(
        query(spark, sample.folder).toArrow().to_pandas(), how="outer"
    )


def encode_texts(vocabulary, texts):
    tokenizer = Tokenizer.from_file(vocabulary.path)
    encodings = tokenizer.encode_batch(list(texts), add_special_tokens=False)
    return [
        np.array([*encoding.ids, vocabulary.end_id], "<u4") for encoding in encodings
    ]


@pytest.mark.parametrize("query", COLUMNS_AFTER_ID, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(
    spark, sample, tmp_path, query
):
    for name in ("documents.parquet", "embeddings.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample.folder}/{name}").empty_table(), tmp_path / name
        )
    result_df = query(spark, str(tmp_path))
    assert result_df.collect() == []
    assert result_df.schema.simpleString().endswith(
        f"_id:bigint,{COLUMNS_AFTER_ID[query]}>"
    )


def test_exact_duplicates_match_sql(spark, sample):
    expected = sample.sql(queries_sql.EXACT_DUPLICATES)
    assert_rows(queries.exact_duplicates(spark, sample.folder), expected)


def test_language_id_accuracy_on_held_out_documents(beside_documents):
    rows = beside_documents(queries.document_languages)
    assert list(rows.held_out) == [zlib.crc32(b"%d" % n) % 3 == 1 for n in rows.doc_id]
    assert (rows.lang == rows.lang_pred)[rows.held_out].mean() >= 0.99


def test_shards_are_balanced_and_colocate_duplicate_texts(beside_documents):
    rows = beside_documents(queries.document_shards)
    assert list(rows["size"]) == [len(text.encode()) + 1 for text in rows.text]
    assert list(rows.text_crc32) == [zlib.crc32(text.encode()) for text in rows.text]
    shard_sizes = rows.groupby("shard")["size"].sum()
    assert (
        list(shard_sizes.index) == list(range(16))
        and shard_sizes.max() < 1.02 * shard_sizes.min()
    )
    assert rows.groupby("text").shard.nunique().max() == 1


def test_secret_digests(beside_documents):
    for row in beside_documents(queries.secret_spans).itertuples():
        expected_spans = ",".join(
            ":".join(map(str, span)) for span in find_rule_spans(row.text, whole=True)
        )
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert (row.n_assign, row.n_hex) == (
            expected_spans.count("assign"),
            expected_spans.count("hex"),
        )
        assert row.spans == expected_spans


def test_secret_spans_are_full_matches_sorted_by_start_offset(spark, tmp_path):
    # These are fake credentials for testing.
    spans_by_text = {
        "😀 Token = '0123456789abcdef'": "assign:2:27,hex:11:27",
        "0123456789abcdeapikey:AKIA0123456789ABCD": "hex:0:16,assign:15:40,access:22:40",
        "password = tooshort": "",
        None: "",
    }
    documents(spark, enumerate(spans_by_text)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = sorted(queries.secret_spans(spark, str(tmp_path)).collect())
    for row, expected_spans in zip(rows, spans_by_text.values(), strict=True):
        assert row.spans == expected_spans
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert row[1:4] == tuple(map(expected_spans.count, ["assign", "access", "hex"]))


def test_checksums_of_stored_and_packed_ids(beside_documents):
    stored = beside_documents(queries.stored_token_ids)
    ids = encode_texts(recipes.word_vocabulary(), stored.text)
    assert list(stored.ids_crc32) == list(map(zlib.crc32, ids))
    assert list(stored.start + stored.n_tokens) == list(np.cumsum(list(map(len, ids))))

    chunks = beside_documents(queries.packed_sequences)
    for chunk, ids in zip(
        chunks.itertuples(), encode_texts(recipes.byte_vocabulary(), chunks.text)
    ):
        assert chunk.ids_crc32 == zlib.crc32(
            ids[chunk.start : chunk.start + chunk.length]
        )
    assert chunks.sequence_id.nunique() < 1.01 * chunks.length.sum() / 2048


def test_each_stage_processes_previous_stage_output(spark):
    languages = enumerate(["aa", "bb"] * 40, 200)
    clean_rows = [
        (n, generate_text(n, 120, lang), lang, f"s{n % 4}") for n, lang in languages
    ]
    duplicate_rows = [
        (150, clean_rows[0][1].replace("t", "T"), "aa", "s0"),
        (400, mutate_text(clean_rows[1][1], 1, 0)),
    ]
    docs = documents(
        spark, [*EDGE_CASE_ROWS, *clean_rows, *duplicate_rows], clashing=True
    )
    columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, ""))
        ids_by_stage[name] = Counter(
            row["doc_id"] for row in collect_records(docs) if not row.get("piece")
        )

    assert not {100, 101, 102, 103} & set(ids_by_stage["language_id"])
    assert ids_by_stage["language_id"] - ids_by_stage["exact_dedup"] == {7: 1, 150: 1}
    assert ids_by_stage["exact_dedup"] - ids_by_stage["near_dedup"] == {400: 1}
    assert (
        {row[0] for row in clean_rows}
        <= set(ids_by_stage["near_dedup"])
        >= set(ids_by_stage["source_mixing"])
    )
    assert max(ids_by_stage["source_mixing"][row[0]] for row in clean_rows) == 2
    assert ids_by_stage["packing"] == ids_by_stage["source_mixing"]
