"""Tests for small-file handling, using synthetic workbooks where only the first has a request."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from seatledger.queries import all_queries
from seatledger.schemas import REQUEST_HEADER
from seatledger.session import small_files_together
from seatledger.sources.archives import unpack_files
from tests.datasets import make_workbook
from tests.helpers import (
    ARROW_BATCH_BYTES_CONF,
    get_max_batch_bytes,
    run_with_task_counts,
)

REQUEST = [
    "Ada",
    "Lee",
    "1 Elm St",
    "30",
    "EWR",
    "LAX",
    "2150-01-05",
    "first",
    "9:5:3",
    "2",
]
FILES_PER_CORE = 100


@pytest.fixture
def in_few_tasks(spark, awkward, tmp_path, settings):
    """Return a function that collects a query and asserts it used far fewer tasks than files."""
    settings({"spark.sql.files.maxPartitionBytes": "16m"})
    n_files = FILES_PER_CORE * spark.sparkContext.defaultParallelism
    header = list(REQUEST_HEADER.values())
    archive = {
        "file_name": [f"{n}.xml" for n in range(n_files)],
        "content": [
            make_workbook([header] if n else [header, REQUEST]) for n in range(n_files)
        ],
    }
    folder = shutil.copytree(awkward.folder, tmp_path / "data")
    pq.write_table(pa.table(archive), folder / "pnr_workbooks.parquet")

    def run_query(name):
        query = all_queries()[name]
        rows, task_counts = run_with_task_counts(
            spark, lambda: query(spark, str(folder)).collect()
        )
        assert max(task_counts) < n_files / 10
        return rows

    return run_query


def test_unpack_writes_exactly_one_complete_file_per_row(spark, tmp_path):
    files = [("a.xml", "é\r\n\x00"), ("../b.gz", ""), ("_c", None)]
    archive = spark.createDataFrame(files, "file_name string, content string")
    for _ in range(2):
        unpack_files(archive, str(tmp_path / "in box"))
    unpacked = [
        (f.parent.name, f.read_bytes()) for f in tmp_path.rglob("*") if f.is_file()
    ]
    assert sorted(unpacked) == sorted(
        (f"archived={name.encode().hex().upper()}", (content or "").encode() + b"\n")
        for name, content in 2 * files
    )


def test_small_file_packing_limits_arrow_batch_size(spark, settings):
    settings({ARROW_BATCH_BYTES_CONF: "64m"})
    spark.conf.unset(ARROW_BATCH_BYTES_CONF)
    files_df = spark.range(0, 100, 1, 1).selectExpr(
        "binary(concat(id, repeat('x', 100000))) AS bytes"
    )
    with small_files_together(spark):
        assert get_max_batch_bytes(files_df) < 3 << 20
    assert spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None
