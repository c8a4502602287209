"""Tests for stored tables, scratch storage and Hadoop file system support."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col
from seatledger.sources.archives import unpack_files
from seatledger.sources.dataset import read_table
from seatledger.sources.scratch import materialize
from seatledger.sources.spreadsheets import read_workbooks
from seatledger.sources.tables import AppendOnlyTable, MergeOnReadTable, StoredTable
from seatledger.sources.workbooks import extract_workbook_requests
from tests import brute_force
from tests.helpers import assert_rows


def ids(df):
    return sorted(row.id for row in df.collect())


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    failing_df = spark.range(9).filter(assert_true(col("id") < 8, "stopped").isNull())
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match="stopped"):
            write(failing_df)
    table.stage(spark.range(50))
    assert ids(StoredTable(spark, str(tmp_path)).read()) == [0, 1]


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "a folder"))
    table.append(spark.range(2))
    table.append(spark.range(5, 6))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id > 0"))
    assert (ids(snapshot_df), ids(table.read())) == ([0, 1, 5], [1, 5])
    assert len(table.superseded()) == 1


def test_merge_ignores_duplicate_tag_even_after_compaction(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    table = MergeOnReadTable(spark, str(tmp_path), ["key"], sum_by_key, max_parts=2)
    for batch_id, key in enumerate(["'a'", "NULL", "'a'", "NULL", "'b'"]):
        for _ in range(2):
            table.merge(
                spark.sql(f"SELECT string({key}) AS key, 1L AS n"), f"batch-{batch_id}"
            )
        assert len(table.parts()) <= 2
    assert dict(table.read().collect()) == {"a": 2, None: 2, "b": 1}


def test_append_only_table_respects_max_parts_and_stores_latest_batch_separately(
    spark, tmp_path
):
    failing_df = spark.range(1).filter(assert_true(col("id") < 0, "stopped").isNull())
    for batch_id in range(5):
        table = AppendOnlyTable(spark, str(tmp_path), max_parts=3)
        tag = f"batch-{batch_id}"
        with pytest.raises(Exception, match="stopped"):
            table.append(failing_df, tag)
        for _ in range(2):
            part = table.append(spark.range(batch_id, batch_id + 1), tag)
            assert ids(table.read_parts(part)) == [batch_id]
        assert len(table.parts()) <= 3
        assert ids(table.read()) == list(range(batch_id + 1))


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_files_and_tables_support_any_hadoop_file_system(spark, awkward, tmp_path):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.cluster.link./shared", tmp_path.as_uri())
    workbooks_uri = "viewfs://cluster/shared/workbooks"
    unpack_files(read_table(spark, awkward.folder, "pnr_workbooks"), workbooks_uri)
    table = StoredTable(spark, "viewfs://cluster/shared/requests")
    table.replace(extract_workbook_requests(read_workbooks(spark, workbooks_uri)))
    assert_rows(
        table.read(), brute_force.workbook_requests(awkward.rows("pnr_workbooks"))
    )
