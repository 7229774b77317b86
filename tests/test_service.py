"""Tests that incremental runs produce the same tables as a single run, despite out-of-order input and failures."""

from crashlens.jobs import processing as processing_jobs
from crashlens.jobs import service
from crashlens.jobs.publishing import read_documents
from crashlens.queries import processing, trends
from crashlens.sources import tables
from crashlens.sources.indexed_table import IndexedTable
from crashlens.sources.store import Store
from tests.comparison import assert_same_rows
from tests.faults import list_data_files, failing_after, unreadable
from tests.rows import (
    crash_id,
    march_datetime,
    report,
    stack,
    submission,
    values,
    version,
)

A, B, C, D, E = (crash_id(number) for number in range(1, 6))
FIXED_TABLES = {
    "reports": [
        report(1, march_datetime(5), uuid=A),
        report(3, march_datetime(6), uuid=C),
        report(20, march_datetime(7)),
    ],
    "stack_dumps": [
        {"uuid": uuid, "exit_code": 0, "stack_text": stack("paint")}
        for uuid in (A, B, C, D, E)
    ],
    "product_versions": [version(1)],
}


def copy(receipt_id, uuid, store="primary", day=12, received=None, **fields):
    row = submission(
        receipt_id,
        uuid,
        store,
        submitted_timestamp=f"2024-03-{day:02d}T10:00:00",
        **fields,
    )
    return row | {"received_at": received or march_datetime(12, 11)}


def test_retries_with_late_tied_and_duplicate_submissions_match_single_run(
    spark, inputs, store, tmp_path
):
    def run(target_store, raw_crashes):
        return trends.submissions_to_top_crashers(
            spark,
            inputs(raw_crashes=raw_crashes, **FIXED_TABLES),
            out_dir=target_store.root,
        )

    first_batch = [
        copy(10, A, "fallback", day=9),
        copy(11, C, "orphan"),
        copy(12, D, Version=""),
        copy(13, E, "orphan"),
    ]
    # Covers a higher-priority copy on another day, a timestamp tie, higher-priority copies with no version,
    # a lower-priority copy and an invalid crash ID.
    second_batch = [
        copy(2, A, received=march_datetime(1)),
        copy(3, B),
        copy(4, C, Version=""),
        copy(5, E, Version=""),
    ]
    second_batch += [
        copy(6, D, "fallback", received=march_datetime(12, 10, 59)),
        copy(7, "junk"),
        first_batch[0],
    ]
    single_run_store = Store(spark, str(tmp_path / "at_once"))
    expected_df = run(single_run_store, first_batch + second_batch)
    assert values(expected_df, "signature", "crash_count", "fresh_count") == [
        ("draw()", 2, 0),
        ("paint", 2, 2),
    ]

    run(store, first_batch)
    with failing_after(IndexedTable, "upsert"):
        run(store, second_batch)
    with failing_after(service, "process"):
        run(store, second_batch)
    assert_same_rows(run(store, first_batch + second_batch), expected_df)

    run_specific_columns = ("report_id", "started_datetime", "completed_datetime")
    for spec in (
        tables.REPORTS,
        tables.REPORT_FRAMES,
        tables.QUARANTINE,
        tables.PROCESSED_RECEIPTS,
        tables.SIGNATURE_COUNTS,
        tables.FRESH_SIGNATURE_COUNTS,
        tables.CRASH_COUNTS,
    ):
        assert_same_rows(
            *(
                output_store[spec].read().drop(*run_specific_columns)
                for output_store in (store, single_run_store)
            )
        )
    assert len(set(values(store[tables.REPORTS].read(), "report_id"))) == 4
    schema = "uuid string, processor_notes string"
    assert_same_rows(
        *(
            read_documents(output_store, processing_jobs.PROCESSED_DOCUMENTS, schema)
            for output_store in (store, single_run_store)
        )
    )


def test_incremental_run_processes_only_new_receipts_and_reads_only_affected_partitions(
    spark, inputs, store
):
    old_submission = copy(1, B, day=8, received=march_datetime(8))
    new_submission = copy(2, A)
    trends.submissions_to_top_crashers(
        spark, inputs(raw_crashes=[old_submission], **FIXED_TABLES), out_dir=store.root
    )
    input_dir = inputs(raw_crashes=[old_submission, new_submission], **FIXED_TABLES)
    unaffected_days = ("2024-03-06", "2024-03-07", "2024-03-08")
    unaffected_files = list_data_files(
        *(
            f"{store[tables.SIGNATURE_COUNTS].path}/report_date={day}"
            for day in unaffected_days
        )
    )
    unaffected_partitions = [
        f"{store[spec].path}/{spec.day}={day}"
        for spec in (tables.REPORTS, tables.REPORT_FRAMES, tables.PROCESSED_RECEIPTS)
        for day in unaffected_days
    ]
    with unreadable(*unaffected_partitions):
        processed_df = processing.process_crashes(
            spark, input_dir, out_dir=store.root, only_new=True
        )
        assert values(processed_df, "uuid", "replaces_report") == [(A, True)]
        top_crashers_df = trends.submissions_to_top_crashers(
            spark, input_dir, out_dir=store.root
        )
    assert values(top_crashers_df, "signature", "crash_count", "fresh_count") == [
        ("draw()", 2, 0),
        ("paint", 2, 2),
    ]
    assert len(unaffected_files) == 3 and unaffected_files < list_data_files(
        store[tables.SIGNATURE_COUNTS].path
    )
