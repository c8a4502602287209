import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from tokenizers import Tokenizer

from seatledger.llm import recipes
from seatledger.llm.token_counts import PARAGRAPH_END, count_tokens, join_fields
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, documents, generate_text


def offsets(vocabulary, texts):
    tokenizer = Tokenizer.from_file(vocabulary.path)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.offsets for encoding in encodings]


@pytest.mark.parametrize("named", [recipes.byte_vocabulary, recipes.word_vocabulary])
@pytest.mark.parametrize("rule", ["first", "middle", "last"])
def test_token_counts_match_full_text_tokenizer_offsets(spark, named, rule):
    texts = [*EDGE_CASE_TEXTS[:-1], *(generate_text(n, 30, "bb") for n in range(20))]
    bounds = [
        (0, 3),
        (3, 4),
        (2, 17),
        (9, 9),
        (12, 5),
        (-4, 6),
        (20, 10**12),
        (None, 8),
        (8, None),
    ]
    sections = ", ".join(f"('s', bigint({a}), bigint({b}))" for a, b in bounds)
    sections = expr(f"array({sections})".replace("None", "NULL"))
    section_counts = count_tokens(
        documents(spark, enumerate(texts)), named(), sections, rule
    ).collect()
    spans = offsets(named(), texts)
    assert len(section_counts) == len(texts) * len(bounds)
    for row in section_counts:
        in_section_masks = [
            [row.start <= pos < row.end for pos in range(*span)]
            for span in spans[row.doc_id]
        ]
        get_anchor_index = {
            "first": lambda n: 0,
            "middle": lambda n: n // 2,
            "last": lambda n: n - 1,
        }[rule]
        assert row.n_tokens == sum(
            mask[get_anchor_index(len(mask))] for mask in in_section_masks
        )
        assert row.n_crossing == sum(
            any(mask) and not all(mask) for mask in in_section_masks
        )
        assert row.doc_tokens == len(in_section_masks)


def test_section_counts_sum_to_document_totals_for_edge_cases(spark):
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True)
    vocabulary = recipes.byte_vocabulary()
    expected = Counter()
    for row, spans in zip(
        EDGE_CASE_ROWS, offsets(vocabulary, [row[1] for row in EDGE_CASE_ROWS])
    ):
        expected[row[0]] += len(spans)
    for pattern in (PARAGRAPH_END, re.compile("n")):
        counts_df = count_tokens(docs, vocabulary, pattern)
        assert dict(counts_df.groupBy("doc_id").sum("n_tokens").collect()) == expected
        assert counts_df.filter("section = 0").count() == len(EDGE_CASE_ROWS)


def test_token_spanning_two_fields_is_counted_once(spark):
    text, sections = join_fields(
        {"a": lit("to"), "b": lit(None), "c": lit("day is")}, ""
    )
    docs = spark.range(1).select(col("id").alias("doc_id"), text.alias("text"))
    counts_df = count_tokens(docs, recipes.byte_vocabulary(), sections, "first")
    assert [
        tuple(row)
        for row in counts_df.select("name", "n_tokens", "n_crossing").collect()
    ] == [
        ("a", 1, 1),
        ("b", 0, 0),
        ("c", 1, 1),
    ]
    no_sections_df = count_tokens(
        docs, recipes.byte_vocabulary(), F.slice(sections, 1, 0)
    )
    assert [(row.name, row.n_tokens) for row in no_sections_df.collect()] == [(None, 2)]
