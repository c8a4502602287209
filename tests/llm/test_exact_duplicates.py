import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from seatledger.llm.bloom import BloomFilter
from seatledger.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from tests.helpers import get_final_plan, collect_records
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, documents

ROWS = [
    *(row[:2] for row in EDGE_CASE_ROWS),
    *enumerate(["Same", "sAME", "same ", "ÄB", "äB", "Äb", "K", "k"], 200),
    *((1000 + n, "hot" if n % 3 == 0 else f"text {n % 500}") for n in range(900)),
]


def sha256(text):
    return hashlib.sha256((text or "").encode().lower()).hexdigest()


def expected_report():
    ids_by_digest = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_digest[sha256(text)].append(doc_id)
    for digest, ids in ids_by_digest.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id))
        yield from (
            (i, ids[-1], len(ids), n == len(ids), digest) for n, i in enumerate(ids, 1)
        )


def test_report_matches_reference_even_with_saturated_bloom_filter(
    spark, many_partitions
):
    docs_df = documents(spark, ROWS, clashing=True)
    for report_df in (
        find_exact_duplicates(docs_df),
        find_exact_duplicates(docs_df, max_filter_words=1),
    ):
        assert Counter(map(tuple, report_df.collect())) == Counter(expected_report())


def test_deduplication_keeps_one_full_row_per_text_without_python_udfs(spark):
    docs_df = documents(spark, ROWS, clashing=True)
    deduplicated_df = drop_exact_duplicates(docs_df)
    rows = collect_records(deduplicated_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter((row["doc_id"], sha256(row["text"])) for row in rows) == Counter(
        (doc_id, digest)
        for doc_id, _, _, is_kept, digest in expected_report()
        if is_kept
    )
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    assert not any(
        node in get_final_plan(deduplicated_df)
        for node in ("Python", "InArrow", "InPandas")
    )


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    keys_df = spark.range(60_000).selectExpr("if(id < 3000, id % 1200, id) AS key")
    candidates_df, unique_df = BloomFilter.of_repeats(keys_df, col("key")).split(
        keys_df, col("key")
    )
    assert unique_df.where("key < 3000").isEmpty()
    assert candidates_df.where("key >= 3000").count() < 0.05 * 57_000
    assert "Exchange hashpartitioning" not in get_final_plan(unique_df)


@pytest.fixture(params=["en", "tr", "lt"])
def jvm_locale(spark, request):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag(request.param))
    yield
    locale_class.setDefault(original_locale)


def test_deduplication_ignores_only_ascii_case_in_any_locale(spark, jvm_locale):
    duplicates = ["é I", "é i", "J\u0301", "j\u0301", "AΣ", "aΣ"]
    distinct = ["ÄB", "äB", "\u212a", "k", "aς", "é ı"]
    deduplicated_df = drop_exact_duplicates(
        documents(spark, enumerate([*duplicates, *distinct]))
    )
    assert sorted(row.text for row in deduplicated_df.collect()) == sorted(
        [*duplicates[1::2], *distinct]
    )
