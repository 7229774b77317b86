"""Tests for out-of-order and late data, restarts and batch replay. Each delivery restarts the job from its checkpoint."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from crashlens.functions.signatures import SignatureRules
from crashlens.operators.sampling import SamplingPolicy, SamplingRule
from crashlens.queries import facts, streams
from crashlens.session import overridden
from crashlens.sources import tables
from crashlens.sources.inputs import InputTables
from crashlens.sources.stored_table import StoredTable
from crashlens.streaming import hangs, recent, reports, submissions
from crashlens.streaming.feed import Feed, run_available_batches
from tests.faults import unreadable
from tests.rows import (
    crash_id,
    march_datetime,
    report,
    stack,
    submission,
    table,
    values,
    version,
)

A, B, C = (crash_id(number) for number in (1, 2, 3))


class StreamHarness:
    def __init__(self, spark, store, input_table, build_writers, *args):
        self.spark, self.input_table = spark, input_table
        self.feed = Feed(spark, store.folder("feed"), input_table)
        self.writers = build_writers(self.feed, store, *args)

    def deliver(self, *rows):
        self.feed.deliver(table(self.spark, self.input_table, rows).coalesce(1))
        return self.run()

    def run(self):
        """Process all available batches and return the number of state rows held by the first query."""
        progress = run_available_batches(self.spark, self.writers)[0].lastProgress
        assert len(progress.sources) == 1, "all parts of a job must see the same files"
        assert all(
            "rocksdbSstFileSize" in operator.customMetrics
            for operator in progress.stateOperators
        )
        return sum(operator.numRowsTotal for operator in progress.stateOperators)


@pytest.fixture
def catalog(spark):
    return table(spark, "product_versions", [version(1, "manual")])


@pytest.fixture
def deliver_twice(monkeypatch):
    """Return a helper that fails a batch after a write but before its commit, then restarts the job to replay it."""

    def deliver_with_replay(job, write_method, *rows, target_spec=None):
        original_write = getattr(StoredTable, write_method)

        def write_then_fail(stored_table, *args):
            original_write(stored_table, *args)
            if target_spec in (None, stored_table.spec):
                raise OSError("lost after writing")

        with monkeypatch.context() as patch:
            patch.setattr(StoredTable, write_method, write_then_fail)
            with pytest.raises(StreamingQueryException, match="lost after writing"):
                job.deliver(*rows)
        return job.run()

    return deliver_with_replay


@pytest.mark.parametrize(
    "last_written", [tables.QUARANTINE, tables.LIVE_CRASHES], ids=lambda spec: spec.name
)
def test_deduplication_keeps_preferred_submission_regardless_of_arrival_order(
    spark, store, deliver_twice, last_written
):
    stack_dumps = table(spark, "stack_dumps", [(A, 0, stack("draw"))])
    policy = SamplingPolicy([SamplingRule(0, "Vendor"), SamplingRule(100)])
    job = StreamHarness(
        spark,
        store,
        "raw_crashes",
        submissions.process_crashes,
        stack_dumps,
        SignatureRules(),
        policy,
    )
    job.deliver(
        submission(1, A, "fallback", Version="old"),
        submission(5, B),
        submission(6, C, Vendor="x"),
    )
    assert values(submissions.read_live_reports(store), "uuid", "version") == [
        (A, "old"),
        (B, "11.0"),
    ]
    second_batch = [
        submission(9, A, Version="best"),
        submission(4, B, Version=""),
        submission(7, "junk"),
    ]
    deliver_twice(job, "append", *second_batch, target_spec=last_written)
    job.deliver(submission(10, A, Version="worse"), submission(5, B), *second_batch)
    assert values(
        submissions.read_live_reports(store), "uuid", "version", "signature"
    ) == [(A, "best", "draw")]
    submissions.remove_superseded_duplicates(store)
    assert values(store[tables.LIVE_CRASHES].read(), "uuid", "receipt_id") == [
        (A, 9),
        (B, 4),
        (C, 6),
    ]
    assert values(store[tables.QUARANTINE].read(), "receipt_id", "problem") == [
        (4, "no version"),
        (7, "invalid crash id"),
    ]


def test_batch_prunes_stack_dump_partitions_and_does_not_read_existing_output(
    spark, store
):
    stack_dump_rows = [
        (A, 0, stack("draw"), march_datetime(12).date()),
        (crash_id(2, 13), 0, "", march_datetime(13).date()),
    ]
    store[tables.STACK_DUMPS].replace(
        table(spark, tables.STACK_DUMPS.columns, stack_dump_rows)
    )
    (other_partition_file,) = Path(store[tables.STACK_DUMPS].path).glob(
        "id_date=2024-03-13/part-*"
    )
    other_partition_file.write_text(
        "damaged on purpose, so that reading this day would fail"
    )
    stack_dumps = InputTables(spark, store.root).laid_out("stack_dumps")
    policy = SamplingPolicy([SamplingRule(100)])
    job = StreamHarness(
        spark,
        store,
        "raw_crashes",
        submissions.process_crashes,
        stack_dumps,
        SignatureRules(),
        policy,
    )
    job.deliver(submission(1, A, "fallback", Version="old"), submission(7, "junk"))
    files_before = set(Path(store[tables.LIVE_CRASHES].path).rglob("part-*"))
    with unreadable(store[tables.LIVE_CRASHES].path, store[tables.QUARANTINE].path):
        job.deliver(
            submission(2, A, Version="best"),
            submission(7, "junk"),
            submission(8, "junk"),
        )
    assert values(store[tables.QUARANTINE].read(), "receipt_id") == [7, 8]
    assert files_before < set(Path(store[tables.LIVE_CRASHES].path).rglob("part-*"))
    assert values(submissions.read_live_reports(store), "version", "signature") == [
        ("best", "draw")
    ]


def test_late_and_duplicate_receipts_are_counted_exactly_once(
    spark, store, deliver_twice, monkeypatch
):
    monkeypatch.setattr(recent, "BATCHES_PER_MERGE", 2)
    job = StreamHarness(
        spark,
        store,
        "raw_crashes",
        submissions.count_submissions,
        table(spark, "stack_dumps", [(A, 0, "")]),
    )
    hang = submission(1, A, ProcessType="plugin", HangID="")
    job.deliver(hang, hang, submission(2, B))
    deliver_twice(
        job,
        "rewrite",
        hang,
        submission(3, B),
        submission(4, C, submitted_timestamp="2024-03-01T00:00:59"),
    )
    assert values(submissions.read_counters_with_backlog(store)) == [
        (march_datetime(1), 1, 0, 0, 1, 1),
        (march_datetime(12, 10, 5), 3, 1, 0, 2, 3),
    ]


def test_window_is_written_once_on_close_and_late_reports_are_stored_separately(
    spark, store, catalog, deliver_twice
):
    job = StreamHarness(
        spark, store, "reports", reports.count_signature_windows, catalog
    )
    deadline = march_datetime(12, 12, 12)
    future_dated_report = report(2, march_datetime(30), completed_datetime=deadline)
    assert job.deliver(report(1), future_dated_report) == 2
    assert not store[tables.SIGNATURE_WINDOWS].exists()

    late_reports = [
        report(4, completed_datetime=deadline + timedelta(seconds=1)),
        report(5, completed_datetime=None),
    ]
    job.feed.advance_clock(march_datetime(13))
    assert (
        deliver_twice(
            job, "append", report(3, completed_datetime=deadline), *late_reports
        )
        == 1
    )
    assert values(
        store[tables.SIGNATURE_WINDOWS].read(), "window_end", "crash_count"
    ) == [(march_datetime(12, 10, 12), 2)]
    assert values(reports.read_late_reports(store), "uuid") == [
        crash_id(4),
        crash_id(5),
    ]


@pytest.mark.parametrize(
    ("hand_over", "first_count", "set_aside"), [(True, 2, []), (False, 1, [B])]
)
def test_live_reports_after_replay_are_counted_or_stored_as_late(
    spark, inputs, store, catalog, hand_over, first_count, set_aside
):
    input_dir = inputs(reports=[report(1)], product_versions=[version(1, "manual")])
    streams.stream_signature_windows(
        spark, input_dir, out_dir=store.root, deliveries=1, hand_over=hand_over
    )
    feed = Feed(spark, store.folder("feeds/signature_windows"), "reports")
    feed.deliver(
        table(
            spark,
            "reports",
            [
                report(2, march_datetime(12, 10, 11)),
                report(3, march_datetime(12, 10, 12)),
            ],
        )
    )
    feed.advance_clock(march_datetime(13))
    run_available_batches(spark, reports.count_signature_windows(feed, store, catalog))
    counts = values(store[tables.SIGNATURE_WINDOWS].read(), "window_end", "crash_count")
    assert counts == [
        (march_datetime(12, 10, 12), first_count),
        (march_datetime(12, 10, 24), 1),
    ]
    assert values(reports.read_late_reports(store), "uuid") == set_aside


def test_original_report_can_arrive_after_duplicates_and_closed_window_state_is_evicted(
    spark, store
):
    job = StreamHarness(spark, store, "reports", reports.flag_duplicates)
    assert job.deliver(report(2), report(3)) > 0
    original_report = report(
        1,
        client_crash_date=march_datetime(12, 10),
        completed_datetime=march_datetime(12, 12, 30),
    )
    late_report = report(
        4,
        client_crash_date=march_datetime(12, 9),
        completed_datetime=march_datetime(12, 13, 1),
    )
    job.feed.advance_clock(march_datetime(13))
    assert job.deliver(original_report, late_report) == 0
    assert values(store[tables.DUPLICATES].read(), "uuid", "duplicate_of") == [
        (A, A),
        (B, A),
        (C, A),
    ]


def test_backlog_is_processed_in_bounded_batches_and_repair_counts_late_reports(
    spark, inputs, store, catalog
):
    feed = Feed(spark, store.folder("feed"), "reports", batch_bytes=1)
    first_delivery = [report(day, march_datetime(day)) for day in (9, 7, 6, 5)]
    second_delivery = [
        report(1, march_datetime(5), completed_datetime=march_datetime(10)),
        report(10, march_datetime(10)),
    ]
    # Write one file per report, newest first, because ordering is not guaranteed within a delivery.
    with overridden(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        feed.deliver(table(spark, "reports", first_delivery).coalesce(1))
    feed.deliver(table(spark, "reports", second_delivery).coalesce(1))
    (query,) = run_available_batches(
        spark, reports.count_signature_windows(feed, store, catalog)
    )
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 7
    assert values(store[tables.SIGNATURE_WINDOWS].read(), "crash_count") == [1] * 4
    assert values(reports.read_late_reports(store), "uuid") == [crash_id(1, 5)]

    store.save_note(
        "signature_windows", {"tracked_from": march_datetime(30).isoformat()}
    )
    input_dir = inputs(
        reports=first_delivery + second_delivery,
        product_versions=[version(1, "manual")],
    )
    repaired_df = facts.repair_signature_windows(
        spark, input_dir, out_dir=store.root, as_of=march_datetime(10), only_dirty=True
    )
    assert values(repaired_df, "crash_count", "count_before") == [(1, 1)] * 3 + [(2, 1)]


def make_hang_report(number, at, process_type=None, hangid="h", **columns):
    return report(number, at, hangid=hangid, process_type=process_type, **columns)


def test_hang_reports_behind_watermark_are_paired_once_and_incomplete_reports_stored_as_late(
    spark, store, deliver_twice
):
    job = StreamHarness(spark, store, "reports", hangs.pair_hangs)
    job.feed.deliver(
        table(
            spark,
            "reports",
            [make_hang_report(1, march_datetime(4), hangid="forgotten")],
        )
    )
    job.deliver(
        make_hang_report(2, march_datetime(25), hangid="lone"),
        make_hang_report(
            3, march_datetime(25), "plugin", "lone", completed_datetime=None
        ),
    )
    late_reports = [
        make_hang_report(4, march_datetime(5), "plugin", "forgotten"),
        make_hang_report(5, march_datetime(5)),
        make_hang_report(6, march_datetime(5), "plugin"),
    ]
    deliver_twice(
        job,
        "append",
        *late_reports,
        make_hang_report(7, march_datetime(17), "plugin", "waits"),
        target_spec=tables.HANG_PAIRS
    )
    job.deliver(make_hang_report(8, march_datetime(19), hangid="waits"))
    assert values(hangs.read_hang_pairs(store), "hangid", "gap_seconds") == [
        ("forgotten", 86400),
        ("h", 0),
        ("waits", -2 * 86400),
    ]
    assert values(reports.read_late_reports(store, "hang_pairs"), "uuid") == [
        crash_id(3, 25)
    ]


def test_hang_reports_are_paired_across_restarts_and_expired_state_is_evicted(
    spark, store
):
    job = StreamHarness(spark, store, "reports", hangs.pair_hangs, timedelta(), 1)
    assert (
        job.deliver(
            make_hang_report(1, march_datetime(9), "plugin"),
            make_hang_report(2, march_datetime(17), hangid="x"),
            make_hang_report(3, march_datetime(17), "plugin", "y"),
        )
        == 3
    )
    delayed_completion = {"completed_datetime": march_datetime(18)}
    latest_reports = [
        make_hang_report(6, march_datetime(31), hangid="x"),
        make_hang_report(7, march_datetime(31), "plugin", "y"),
    ]
    assert (
        job.deliver(
            make_hang_report(4, march_datetime(11), **delayed_completion),
            make_hang_report(5, march_datetime(11, micros=1), **delayed_completion),
            *latest_reports
        )
        == 2
    )
    pairs = values(
        hangs.read_hang_pairs(store), "browser_uuid", "plugin_uuid", "gap_seconds"
    )
    assert pairs == [(crash_id(4, 11), crash_id(1, 9), -48 * 3600)]


def test_late_report_updates_first_seen_timestamp(spark, store, catalog, monkeypatch):
    monkeypatch.setattr(recent, "BATCHES_PER_MERGE", 2)
    job = StreamHarness(spark, store, "reports", reports.track_new_signatures, catalog)
    for day in (20, 5, 25):
        job.deliver(report(day, march_datetime(day)))
    assert values(store[tables.BUILD_SIGHTINGS].read(), "first_report") == [
        march_datetime(5)
    ]
    job.deliver(report(26, march_datetime(26)))
    job.deliver(report(4, march_datetime(4)))
    assert values(store[tables.BUILD_SIGHTINGS].read(), "first_report") == [
        march_datetime(5)
    ]
    assert values(reports.read_live_sightings(store), "first_report") == [
        march_datetime(4)
    ]


def test_correlation_counts_are_idempotent_under_batch_replay(
    spark, store, deliver_twice, monkeypatch
):
    def get_daily_totals(counts_df):
        return [
            (day.day, n)
            for day, n in values(
                counts_df.where("crash_group IS NULL"), "report_date", "crash_count"
            )
        ]

    monkeypatch.setattr(recent, "BATCHES_PER_MERGE", 2)
    job = StreamHarness(spark, store, "reports", reports.count_correlations)
    job.deliver(report(1, march_datetime(5)), report(2, march_datetime(20)))
    assert get_daily_totals(reports.live_correlation_counts(store)) == [(5, 1), (20, 1)]
    deliver_twice(
        job, "rewrite", report(3, march_datetime(5)), report(4, march_datetime(21))
    )
    assert get_daily_totals(reports.live_correlation_counts(store)) == [
        (5, 2),
        (20, 1),
        (21, 1),
    ]
    job.deliver(report(5, march_datetime(5)))
    assert get_daily_totals(reports.live_correlation_counts(store)) == [
        (5, 3),
        (20, 1),
        (21, 1),
    ]
    job.deliver(report(6, march_datetime(21)))
    assert get_daily_totals(store[tables.LIVE_CORRELATION_COUNTS].read()) == [
        (5, 3),
        (20, 1),
        (21, 2),
    ]


def test_replaying_table_into_same_store_twice_raises(spark, inputs, store):
    input_dir = inputs(reports=[report(1)])
    streams.stream_new_signatures(spark, input_dir, out_dir=store.root, deliveries=1)
    with pytest.raises(ValueError, match="fed before"):
        streams.stream_new_signatures(spark, input_dir, out_dir=store.root)
