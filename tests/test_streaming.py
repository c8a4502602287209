"""Tests for streaming jobs with out-of-order input and micro-batch failures and retries."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, xxhash64

from seatledger.queries import changes_sql, streams, streams_sql
from seatledger.relations import group_by_determinant
from seatledger.schemas import PASSENGER, RESERVATIONS, WIDE_RELATION
from seatledger.sources.dataset import read_table
from seatledger.sources.tables import StoredTable
from seatledger.streaming import boarding, intake, upserts
from seatledger.streaming.day_log import DayPartitionedLog
from seatledger.streaming.replay import TableReplay, WorkbookReplay
from tests import brute_force
from tests.helpers import assert_rows


@pytest.fixture
def table(spark, awkward):
    return lambda name: read_table(spark, awkward.folder, name)


@pytest.fixture
def shuffled(table):
    """Replay a table as a stream in hash order, uncorrelated with its IDs or dates."""
    return lambda name: TableReplay(table(name), xxhash64(*table(name).columns))


@pytest.fixture
def run_with_a_crash(monkeypatch):
    """Backfill a job, injecting a failure right after the first commit of its second batch.

    A low ``max_parts`` also forces keyed tables to compact during the run.
    """
    original_commit = StoredTable.commit

    def commit_then_fail(self, folder):
        original_commit(self, folder)
        raise OSError("stopped")

    def run(job, *replays):
        job.table.max_parts = 2
        for batch_id in range(replays[0].deliveries):
            for replay in replays:
                replay.deliver(batch_id)
            if batch_id == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(StoredTable, "commit", commit_then_fail)
                    job.catch_up()
            job.catch_up()
        return job.table.read()

    return run


def expected_bookings(dataset):
    return brute_force.clean_requests(
        brute_force.workbook_requests(dataset.rows("pnr_workbooks"))
    )


def test_ingests_sample_workbooks(spark, sample):
    assert_rows(
        streams.stream_workbook_ingest(spark, sample.folder), expected_bookings(sample)
    )


def test_each_workbook_is_ingested_exactly_once(
    spark, awkward, table, run_with_a_crash, tmp_path
):
    workbooks = WorkbookReplay(table("pnr_workbooks"))
    job = intake.ingest_workbooks(workbooks.stream, str(tmp_path))
    assert_rows(run_with_a_crash(job, workbooks), expected_bookings(awkward))
    quarantine_df = StoredTable(spark, f"{tmp_path}/quarantine").read()
    reasons_df = quarantine_df.filter("file_name = 'empty.xml'").select("reason")
    assert [row.reason for row in reasons_df.collect()] == ["malformed"]


def test_running_job_processes_new_batches_and_preserves_session_conf(
    spark, awkward, shuffled, tmp_path
):
    requests = shuffled("booking_requests")
    original_conf = spark.conf.getAll
    job = intake.track_route_demand(requests.stream, str(tmp_path))
    requests.deliver(0)
    job.catch_up()
    query = job.start(every="100 milliseconds")
    try:
        for batch_id in range(1, requests.deliveries):
            requests.deliver(batch_id)
            query.processAllAvailable()
    finally:
        query.stop()
    job.catch_up()
    assert query.recentProgress and spark.conf.getAll == original_conf
    assert_rows(job.table.read(), awkward.sql(streams_sql.ROUTE_DEMAND))


def test_route_demand(awkward, shuffled, run_with_a_crash, tmp_path):
    requests = shuffled("booking_requests")
    job = intake.track_route_demand(requests.stream, str(tmp_path))
    assert_rows(run_with_a_crash(job, requests), awkward.sql(streams_sql.ROUTE_DEMAND))


def test_no_seat_is_sold_twice(awkward, table, run_with_a_crash, tmp_path):
    requests = TableReplay(table("booking_requests"), col("row_ord"))
    job = intake.allocate_on_arrival(requests.stream, str(tmp_path))
    assert_rows(
        run_with_a_crash(job, requests), awkward.sql(streams_sql.SEATS_BY_ARRIVAL)
    )


def test_seat_availability(awkward, table, shuffled, run_with_a_crash, tmp_path):
    sales = shuffled("reservations")
    job = boarding.track_seat_availability(
        sales.stream, table("flights"), str(tmp_path)
    )
    assert_rows(run_with_a_crash(job, sales), awkward.sql(streams_sql.SEAT_BOARD))


def test_check_in_counts(awkward, table, shuffled, run_with_a_crash, tmp_path):
    scans = shuffled("check_in")
    job = boarding.count_check_ins(scans.stream, table("flights"), str(tmp_path))
    assert_rows(run_with_a_crash(job, scans), awkward.sql(streams_sql.CHECK_IN_COUNTS))


def test_check_in_matches(awkward, shuffled, run_with_a_crash, tmp_path):
    sales = shuffled("reservations")
    scans = shuffled("check_in")
    job = boarding.match_check_ins(sales.stream, scans.stream, str(tmp_path))
    assert_rows(
        run_with_a_crash(job, sales, scans), awkward.sql(streams_sql.CHECK_IN_MATCHES)
    )


def test_late_batch_reads_only_its_day_partitions_and_log_stays_compacted(
    spark, tmp_path
):
    def make_batch(batch_id, *partitions):
        return spark.sql(
            f"SELECT {batch_id} AS batch, explode(array{partitions}) AS shelf"
        )

    log = DayPartitionedLog(
        spark, str(tmp_path), make_batch(0, "a", "b").schema.toNullable(), max_parts=2
    )
    for batch_id in (0, 1, 1, 2, 2, 3):
        log.add(
            make_batch(batch_id, "busy", f"day_{batch_id}"),
            ["busy", f"day_{batch_id}"],
            batch_id,
        )
    late_df = log.read(["day_0", "day_3", "day_9"], batch=4)
    assert (
        sorted(late_df.collect()) == [(0, "day_0"), (3, "day_3")]
        and len(late_df.inputFiles()) == 2
    )
    hot_partition_df = log.read(["busy"], batch=4)
    assert sorted(row.batch for row in hot_partition_df.collect()) == [0, 1, 2, 3]
    assert len(hot_partition_df.inputFiles()) == 2
    assert sorted(row.batch for row in log.read(["busy"], batch=2).collect()) == [0, 1]


def test_late_insert_does_not_undo_delete(
    awkward, table, shuffled, run_with_a_crash, tmp_path
):
    log = shuffled("reservation_changes")
    job = upserts.apply_changes(
        table("reservations"), log.stream, RESERVATIONS.key, str(tmp_path)
    )
    assert_rows(
        run_with_a_crash(job, log), awkward.sql(changes_sql.UPSERT_RESERVATIONS)
    )


def test_out_of_order_upsert_keeps_first_line(
    awkward, shuffled, run_with_a_crash, tmp_path
):
    lines = shuffled("wide_seats")
    columns = group_by_determinant(WIDE_RELATION.dependencies)[PASSENGER.key]
    job = upserts.upsert_first_lines(
        lines.stream, PASSENGER.key, columns, "line_no", str(tmp_path)
    )
    result_df = run_with_a_crash(job, lines).drop("line_no")
    assert_rows(result_df, awkward.sql(streams_sql.PASSENGERS_WITH_CONFLICTS))
