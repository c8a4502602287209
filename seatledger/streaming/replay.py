"""Replay a stored table as a stream to backfill a streaming job from historical data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, xxhash64

from seatledger.sources.archives import unpack_files
from seatledger.sources.filesystem import Location
from seatledger.sources.scratch import new_scratch_path
from seatledger.sources.spreadsheets import read_workbook_stream
from seatledger.streaming.jobs import StreamJob, watch_folder

NUM_DELIVERIES = 3


def _delivery_no(rows: DataFrame, order: Column, num_deliveries: int) -> Column:
    """Bucket rows into deliveries of similar size by approximate quantiles of numeric ``order``."""
    sort_key = order.cast("double")
    probabilities = [i / num_deliveries for i in range(1, num_deliveries)]
    quantiles = rows.select(sort_key.alias("position")).approxQuantile(
        "position", probabilities, 0.05
    )
    return sum(((sort_key > quantile).cast("int") for quantile in quantiles), lit(0))


class TableReplay:
    """Replays a table's rows as a ``stream``, in ascending order of a numeric column."""

    def __init__(
        self, rows: DataFrame, order: Column, num_deliveries: int = NUM_DELIVERIES
    ):
        self.deliveries = num_deliveries
        self._rows = rows
        self._folder = new_scratch_path(rows.sparkSession, "replay")
        numbered = rows.withColumn(
            "delivery_no", _delivery_no(rows, order, num_deliveries)
        )
        numbered.write.partitionBy("delivery_no").parquet(f"{self._folder}/waiting")
        Location(rows.sparkSession, f"{self._folder}/arrived").make_folder()
        self.stream = watch_folder(
            rows.sparkSession, f"{self._folder}/arrived", rows.schema
        )

    def deliver(self, delivery_no: int) -> None:
        staged = Location(
            self._rows.sparkSession, f"{self._folder}/waiting/delivery_no={delivery_no}"
        )
        if staged.exists():
            staged.move_to(f"{self._folder}/arrived/{delivery_no}")
        else:
            self._rows.limit(0).write.parquet(f"{self._folder}/arrived/{delivery_no}")


class WorkbookReplay:
    """Replays an archive's files as a ``stream`` of workbooks, in no particular order."""

    def __init__(self, archive: DataFrame, num_deliveries: int = NUM_DELIVERIES):
        self.deliveries = num_deliveries
        self._archive = archive
        self._delivery_no = _delivery_no(archive, xxhash64("file_name"), num_deliveries)
        self._folder = new_scratch_path(archive.sparkSession, "replay")
        Location(archive.sparkSession, self._folder).make_folder()
        self.stream = read_workbook_stream(archive.sparkSession, self._folder)

    def deliver(self, delivery_no: int) -> None:
        unpack_files(
            self._archive.filter(self._delivery_no == delivery_no), self._folder
        )


def backfill(job: StreamJob, *replays: TableReplay | WorkbookReplay) -> DataFrame:
    """Run a job once per delivery, resuming from its checkpoint each time, and return its table."""
    for delivery_no in range(max(replay.deliveries for replay in replays)):
        for replay in replays:
            replay.deliver(delivery_no)
        job.catch_up()
    return job.table.read()
