from collections import Counter
from itertools import accumulate

import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from seatledger.llm import recipes
from seatledger.llm.token_store import TokenStore
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text


def test_store_round_trips_all_rows_in_doc_id_order(spark, many_partitions, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        *((n * 7919 % 1000 + 200, generate_text(n, n % 50)) for n in range(500)),
    ]
    store = TokenStore(spark, str(tmp_path / "ids"))
    vocabulary = recipes.word_vocabulary()
    store.write(documents(spark, rows, clashing=True), vocabulary)
    stored = store.read().orderBy("start").collect()

    tokenizer = Tokenizer.from_file(vocabulary.path)
    assert Counter((row.doc_id, *row.ids) for row in stored) == Counter(
        (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        for doc_id, text, *_ in rows
    )
    doc_ids = [row.doc_id for row in stored]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]
    with pytest.raises(AnalysisException):
        store.write(documents(spark, []), vocabulary)


def test_stripes_are_read_in_parallel_and_indexes_skip_rows(spark, settings, tmp_path):
    docs = spark.range(0, 40_000, 2).selectExpr(
        "id AS doc_id", "md5(string(id)) AS text"
    )
    settings(
        {"spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.enabled": "false"}
    )
    store = TokenStore(spark, str(tmp_path / "ids"))
    store.write(docs, recipes.word_vocabulary(), stripe_bytes=64 << 10)
    (file,) = (tmp_path / "ids" / "tokens").glob("*.orc")
    assert orc.ORCFile(file).nstripes > 3

    def count_scanned_rows(doc_id):
        lookup_df = store.read().filter(f"doc_id = {doc_id}")
        assert len(lookup_df.collect()) == 1 - doc_id % 2
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(12_344) <= 1000
    assert count_scanned_rows(12_345) == 0
    settings({"spark.sql.files.maxPartitionBytes": "64k"})
    assert store.read().selectExpr("spark_partition_id()").distinct().count() > 3
