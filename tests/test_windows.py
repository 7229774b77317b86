"""Tests for late reports that are completed after their window has been written."""

from datetime import timedelta

from crashlens.queries import facts
from crashlens.sources import tables
from tests.comparison import assert_same_rows
from tests.faults import list_data_files, unreadable
from tests.rows import march_datetime, report, values, version

CATALOG = [version(1, "manual"), version(2, "manual", "12.0")]


def test_incremental_refresh_with_dirty_window_repair_matches_full_refresh(
    spark, inputs, store
):
    rows = [
        report(1, march_datetime(1), completed_datetime=march_datetime(12, 15)),
        report(2, march_datetime(10)),
        report(3, march_datetime(11), completed_datetime=march_datetime(12, 14)),
        report(4),
        report(5, completed_datetime=march_datetime(12, 15, 5), uptime=7),
        report(6, march_datetime(12, 12, 59)),
    ]
    for as_of in (
        march_datetime(12, 13),
        march_datetime(12, 14),
        march_datetime(12, 16),
    ):
        completed_rows = [row for row in rows if row["completed_datetime"] <= as_of]
        stale_df = facts.refresh_signature_windows(
            spark,
            inputs(reports=completed_rows, product_versions=CATALOG),
            out_dir=store.root,
            as_of=as_of,
        )
    assert values(stale_df, "crash_count") == [1, 1, 1]
    assert values(store[tables.DIRTY_WINDOWS].read()) == [
        march_datetime(11, 0, 12),
        march_datetime(12, 10, 12),
    ]

    input_dir = inputs(
        reports=[*rows, report(7, completed_datetime=None)], product_versions=CATALOG
    )
    with unreadable(f"{store[tables.SIGNATURE_WINDOWS].path}/report_date=2024-03-10"):
        repaired_df = facts.repair_signature_windows(
            spark, input_dir, out_dir=store.root, as_of=as_of, only_dirty=True
        )
    full_refresh_df = facts.refresh_signature_windows(
        spark, input_dir, as_of=as_of, look_back=timedelta(days=4, hours=3)
    )
    assert_same_rows(repaired_df.drop("count_before"), full_refresh_df)
    assert values(repaired_df, "crash_count", "count_before") == [
        (1, 0),
        (1, 1),
        (1, 1),
        (3, 1),
    ]
    assert store[tables.DIRTY_WINDOWS].read().isEmpty()


def test_repair_is_scoped_to_range_and_version_and_rerun_writes_nothing(
    spark, inputs, store
):
    rows = [
        report(10 * day + n, march_datetime(day), version=("11.0", "12.0")[n])
        for day in (5, 6, 7)
        for n in (0, 1)
    ]
    deleted_report = report(1, march_datetime(5), signature="withdrawn")
    facts.build_signature_windows(
        spark,
        inputs(reports=[deleted_report], product_versions=CATALOG),
        out_dir=store.root,
    )
    input_dir = inputs(reports=rows, product_versions=CATALOG)

    def run_repair(**options):
        repaired_df = facts.repair_signature_windows(
            spark, input_dir, out_dir=store.root, **options
        )
        return [
            (end.day, *rest)
            for end, *rest in values(
                repaired_df, "window_end", "product_version_id", "count_before"
            )
        ]

    assert run_repair(
        start=march_datetime(6, 0, 12), end=march_datetime(7, 0, 12), version_id=2
    ) == [(5, 1, 1), (7, 2, 0)]
    assert run_repair(only_dirty=True, start=march_datetime(6)) == [
        (5, 1, 1),
        (6, 1, 0),
        (6, 2, 0),
        (7, 1, 0),
        (7, 2, 1),
    ]
    assert run_repair(end=march_datetime(6))[:3] == [(5, 1, 0), (5, 2, 0), (6, 1, 1)]
    files_before = list_data_files(store[tables.SIGNATURE_WINDOWS].path)
    assert {count_before for *_, count_before in run_repair()} == {1}
    assert list_data_files(store[tables.SIGNATURE_WINDOWS].path) == files_before
