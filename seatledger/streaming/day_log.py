"""A log of all rows in a stream, partitioned so that each batch reads only the days it needs."""

import posixpath
import time
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from seatledger.operators.frames import no_rows
from seatledger.session import limit_listing_parallelism
from seatledger.sources.filesystem import Location

_COMPACTED_SUFFIX = "-whole"


class DayPartitionedLog:
    """A Parquet log partitioned as ``shelf=<side and day>/part=<batch>-<attempt>``.

    A batch reads only the last attempt of each earlier batch, which is the one that succeeded, so
    restarts create no duplicates. A ``shelf`` partition with ``max_parts`` parts is compacted by
    the next batch that writes to it.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, max_parts: int = 16
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.max_parts = max_parts

    def read(self, partitions: Iterable[str], batch: int) -> DataFrame:
        """Read rows written to ``partitions`` before ``batch``. No other partition is listed."""
        parts = [
            part for partition in partitions for part in self._parts(partition, batch)
        ]
        if not parts:
            return no_rows(self.spark, self.schema)
        with limit_listing_parallelism(self.spark):
            df = (
                self.spark.read.schema(self.schema)
                .option("basePath", self.path)
                .parquet(*parts)
            )
        return df.select(self.schema.names)

    def add(self, df: DataFrame, partitions: Iterable[str], batch: int) -> None:
        """Append a batch to the log. ``partitions`` are the values of its ``shelf`` column."""
        to_compact = [
            p for p in partitions if len(self._parts(p, batch)) >= self.max_parts
        ]
        part_name = f"{batch:012d}-{time.time_ns()}"
        part = when(
            col("shelf").isin(to_compact), part_name + _COMPACTED_SUFFIX
        ).otherwise(part_name)
        output_df = df.unionByName(self.read(to_compact, batch)).withColumn(
            "part", part
        )
        output_df.hint("rebalance", "shelf").write.parquet(
            self.path, "append", ["shelf", "part"]
        )

    def _parts(self, partition: str, batch: int) -> list[str]:
        by_batch = {}
        for part in Location(self.spark, f"{self.path}/shelf={partition}").matches(
            "part=*"
        ):
            batch_id = int(
                posixpath.basename(part).removeprefix("part=").partition("-")[0]
            )
            if batch_id < batch:
                by_batch = (
                    {batch_id: part}
                    if part.endswith(_COMPACTED_SUFFIX)
                    else {**by_batch, batch_id: part}
                )
        return list(by_batch.values())
