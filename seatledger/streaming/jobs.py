"""Shared streaming job support: checkpointing, table sinks and exactly-once writes."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from seatledger.concurrency import run_together
from seatledger.session import limit_listing_parallelism
from seatledger.sources.tables import StoredTable

_TAG_PREFIX = "batch-"

BatchWriter = Callable[[DataFrame, str], object]


def watch_folder(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Stream the Parquet files arriving in a folder or any of its subfolders."""
    return spark.readStream.schema(schema).parquet(folder, recursiveFileLookup=True)


def parse_batch_number(tag: str) -> int:
    return int(tag.removeprefix(_TAG_PREFIX))


def combine_writers(*writers: BatchWriter) -> BatchWriter:
    """Fan out each batch to multiple writers, caching it so it is computed only once."""

    def write_batch(batch: DataFrame, tag: str) -> None:
        batch.persist()
        try:
            run_together(
                batch.sparkSession, *(partial(writer, batch, tag) for writer in writers)
            )
        finally:
            batch.unpersist()

    return write_batch


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that keeps ``table`` up to date, with its checkpoint under ``output``.

    ``write`` receives each batch and an idempotency tag. On restart, Spark replays the
    unfinished batch with the same tag, and any table that already has that tag skips the write.
    """

    stream: DataFrame
    output: str
    table: StoredTable
    write: BatchWriter
    mode: str = "append"

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            tag = f"{_TAG_PREFIX}{batch_id}"
            if self.table.part_tagged(tag):
                # The rows are already committed, but the batch must run to update the state store.
                batch.write.format("noop").mode("append").save()
            self.write(batch, tag)

        return (
            self.stream.writeStream.outputMode(self.mode)
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .foreachBatch(write_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process all input that has arrived since the last run, then stop."""
        with limit_listing_parallelism(self.stream.sparkSession):
            self.start().awaitTermination()
