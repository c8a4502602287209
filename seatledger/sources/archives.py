"""Archive tables that store one delivered file per row, as ``file_name`` and ``content``.

Each file is unpacked into a partition directory ``archived=<hex-encoded name>``. This layout works
with Spark's writers and supports names that Spark would otherwise skip, reject or try to decompress.
"""

import re
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    unhex,
    url_decode,
    when,
)

from seatledger.operators.frames import ensure_parallelism
from seatledger.session import default_setting, limit_arrow_batch_size
from seatledger.sources.filesystem import Location
from seatledger.sources.scratch import generate_unique_name

# The partition name Spark's writers use for a null or empty value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Each row holds a whole file, so Spark's default reader batch of 4,096 rows is too large.
_FILES_PER_READ = 32


def get_source_file_name(
    spark: SparkSession, path: str, path_column: str = "_metadata.file_path"
) -> Column:
    """Return a source file's original name if archived, otherwise its path relative to ``path``."""
    base_dir = re.sub(r"[^/]*[*?\[{].*", "", Location(spark, path).absolute_path)
    depth = len(re.findall("[^/]+", base_dir))
    relative_path = regexp_replace(
        path_column, rf"\A[^/]*(?://[^/]*)?+(?:/[^/]+){{0,{depth}}}/", ""
    )
    hex_name = regexp_extract(path_column, r"/archived=([0-9A-F]+)/[^/]+\z", 1)
    decoded_path = url_decode(replace(relative_path, lit("+"), lit("%2B")))
    return when(hex_name != "", unhex(hex_name).cast("string")).otherwise(decoded_path)


def _write_to_mount(files_df: DataFrame, output_dir: str) -> None:
    """Write files atomically from each task, using a hidden temporary file and a rename.

    On a mounted file system, Spark's writer may spawn a process to set the permissions of every
    file and directory, and its commit moves them sequentially.
    """
    file_prefix = generate_unique_name("delivery")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, name_counts = TaskContext.get(), Counter()
        for batch in batches:
            for name, content in zip(batch["archived"].to_pylist(), batch["content"]):
                name_counts[name] += 1
                partition_dir = Path(output_dir, f"archived={name}")
                partition_dir.mkdir(exist_ok=True)
                temp_path = partition_dir / f".{file_prefix}-{task.taskAttemptId()}"
                temp_path.write_bytes((content.as_py() or b"") + b"\n")
                temp_path.replace(
                    partition_dir
                    / f"{file_prefix}-{task.partitionId()}-{name_counts[name]}.txt"
                )
            yield batch.select(["archived"])

    binary_df = files_df.selectExpr(
        f"coalesce(nullif(archived, ''), '{_HIVE_DEFAULT_PARTITION}') AS archived",
        "binary(content) AS content",
    )
    binary_df.mapInArrow(write_partition, "archived string").write.mode(
        "append"
    ).format("noop").save()


def unpack_files(archive_df: DataFrame, output_dir: str) -> str:
    """Append the archived files to ``output_dir`` from the executors and return that directory.

    Each file is written atomically, so task retries are safe. A trailing newline is added, which
    does not affect readers and ensures that Spark lists even an empty file.
    """
    files_df = ensure_parallelism(archive_df).select(
        F.hex("file_name").alias("archived"), "content"
    )
    spark = archive_df.sparkSession
    target = Location(spark, output_dir)
    with (
        default_setting(
            spark, "spark.sql.parquet.columnarReaderBatchSize", _FILES_PER_READ
        ),
        limit_arrow_batch_size(spark),
    ):
        if target.mounted_path:
            target.make_folder()
            _write_to_mount(files_df, target.mounted_path)
        else:
            files_df.write.mode("append").partitionBy("archived").text(output_dir)
    return output_dir
