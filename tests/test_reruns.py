"""Rerunning a job with changed input or at a later time gives the same result as a single fresh run."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from crashlens.functions.signatures import SignatureRules
from crashlens.jobs.processing import PROCESSED_DOCUMENTS
from crashlens.jobs.publishing import read_documents
from crashlens.queries import (
    campaigns,
    correlations,
    exports,
    facts,
    intake,
    linkage,
    operations,
    processing,
    urls,
)
from crashlens.sources import tables
from crashlens.sources.store import Store
from tests.comparison import assert_same_rows
from tests.faults import unreadable
from tests.rows import (
    crash_id,
    march_datetime,
    report,
    stack,
    submission,
    values,
    version,
)

A, B = crash_id(1), crash_id(2)
CATALOG = [version(1), version(2, "manual")]


def list_part_files(store, folder):
    return {
        file.relative_to(store.root)
        for file in Path(store.folder(folder)).rglob("part-*")
    }


def documents(store):
    documents_df = read_documents(
        store, PROCESSED_DOCUMENTS, "uuid string, signature string"
    )
    return [
        (uuid, day.day, signature)
        for uuid, day, signature in values(
            documents_df, "uuid", "report_date", "signature"
        )
    ]


@pytest.mark.parametrize(
    ("midday", "later"), [(None, None), (march_datetime(12, 12), march_datetime(13, 2))]
)
def test_incremental_url_refresh_matches_single_run(
    spark, inputs, store, midday, later
):
    rows = [
        report(hour, march_datetime(12, hour), url="http://a.example")
        for hour in (9, 15, 23)
    ]
    urls.refresh_url_facts(
        spark,
        inputs(reports=rows[:1], product_versions=CATALOG),
        out_dir=store.root,
        as_of=midday,
    )
    stored_df = urls.refresh_url_facts(
        spark,
        inputs(reports=rows, product_versions=CATALOG),
        out_dir=store.root,
        as_of=later,
    )
    assert values(stored_df, "signature", "crash_count") == [("draw()", 3), (None, 3)]


def test_duplicate_detection_over_adjacent_ranges_matches_single_range(
    spark, inputs, store
):
    input_dir = inputs(
        reports=[
            report(1, march_datetime(12, 23, 50)),
            report(2, march_datetime(13, 0, 10)),
        ]
    )
    for day in (12, 13):
        stored_df = linkage.find_duplicate_reports(
            spark,
            input_dir,
            out_dir=store.root,
            start=march_datetime(day),
            end=march_datetime(day + 1),
        )
    assert values(stored_df, "uuid", "duplicate_of") == [(A, A), (crash_id(2, 13), A)]


def test_stored_crash_is_replaced_only_by_higher_priority_copy(spark, inputs, store):
    fallback = submission(1, A, "fallback", submitted_timestamp="2024-03-10T00:00:00")
    primary = submission(2, A)
    for raw_crashes in ([fallback], [fallback, primary], [fallback]):
        stored_df = intake.move_raw_crashes(
            spark, inputs(raw_crashes=raw_crashes), out_dir=store.root
        )
    assert values(stored_df, "uuid", "store", "submitted_at") == [
        (A, "primary", march_datetime(12, 10, 5))
    ]


def test_exports_clear_stale_os_and_product_partitions(spark, inputs, store):
    def publish(*rows, catalog):
        input_dir = inputs(reports=rows, product_versions=catalog)
        exports.publish_module_list(spark, input_dir, out_dir=store.root)
        exports.export_crash_rates(
            spark, input_dir, out_dir=store.root, layout="by_version"
        )

    retained_report = report(1, dump=stack())
    other_day_report = report(3, march_datetime(13), dump=stack())
    removed_report = report(2, dump=stack(), product="Pipwren", os_name="Mac OS X")
    publish(
        retained_report,
        removed_report,
        other_day_report,
        catalog=[version(1), version(2, product_name="Pipwren")],
    )
    publish(retained_report, catalog=[version(1)])
    assert {
        "/".join(file.parts[1:3]) for file in list_part_files(store, "module_lists")
    } == {
        "report_date=2024-03-12/product=Quillon",
        "report_date=2024-03-13/product=Quillon",
    }
    assert {file.parent.name for file in list_part_files(store, "crash_rates")} == {
        "product=Quillon"
    }


def test_input_gaps_from_earlier_runs_are_preserved(spark, inputs, store):
    input_dir = inputs(
        reports=[report(1), report(2, march_datetime(13))], product_versions=CATALOG
    )
    for day in (date(2024, 3, 12), date(2024, 3, 13)):
        facts.update_daily_summaries(
            spark, input_dir, out_dir=store.root, first_day=day, last_day=day
        )
    assert [
        (day.day, name) for day, name in values(store[tables.INPUT_GAPS].read())
    ] == [(12, "raw_adu"), (13, "raw_adu")]


def test_health_ticks_stay_aligned_and_are_backfilled_after_a_pause(
    spark, inputs, store
):
    for as_of in (
        march_datetime(25, 1),
        march_datetime(25, 1, 5, 1),
        march_datetime(25, 2, 4),
    ):
        stored_df = operations.record_processing_health(
            spark,
            inputs(),
            out_dir=store.root,
            as_of=as_of,
            period=timedelta(minutes=10),
        )
    assert values(stored_df, "tick") == [
        march_datetime(25, 0, 55) + timedelta(minutes=5 * step) for step in range(14)
    ]


def test_signature_windows_count_late_reports_by_crash_time_and_reject_grain_change(
    spark, inputs, store
):
    rows = [
        report(1),
        report(2, march_datetime(14), client_crash_date=march_datetime(12, 10, 6)),
    ]
    for count, as_of in ((1, march_datetime(13)), (2, march_datetime(30))):
        input_dir = inputs(reports=rows[:count], product_versions=CATALOG)
        stored_df = facts.refresh_signature_windows(
            spark, input_dir, out_dir=store.root, as_of=as_of, by_crash_time=True
        )
    assert values(stored_df, "window_end", "crash_count") == [
        (march_datetime(12, 10, 12), 2)
    ]
    with pytest.raises(ValueError, match="720_seconds_of_crash_time"):
        facts.refresh_signature_windows(
            spark,
            input_dir,
            out_dir=store.root,
            size=timedelta(hours=1),
            by_crash_time=True,
        )


def test_documents_stay_in_sync_with_reports_and_new_crashes_only_append_files(
    spark, inputs, store
):
    def process(*raw_crashes):
        stack_dumps = [
            {"uuid": uuid, "exit_code": 0, "stack_text": stack("draw", "main")}
            for uuid in (A, B)
        ]
        input_dir = inputs(raw_crashes=raw_crashes, stack_dumps=stack_dumps)
        return values(
            processing.process_crashes(
                spark, input_dir, out_dir=store.root, only_new=True
            ),
            "uuid",
        )

    def make_submission(hour, *args, **fields):
        return submission(*args, **fields) | {"received_at": march_datetime(12, hour)}

    first_submission = make_submission(
        11, 1, A, "fallback", submitted_timestamp="2024-03-10T00:00:00"
    )
    assert process(first_submission) == [A]
    assert process(first_submission, make_submission(12, 2, A)) == [A]
    assert documents(store) == [(A, 12, "draw")]

    existing_files = list_part_files(store, "reports.parquet") | list_part_files(
        store, PROCESSED_DOCUMENTS
    )
    assert process(
        first_submission, make_submission(13, 3, A, "orphan"), make_submission(13, 4, B)
    ) == [B]
    assert existing_files < list_part_files(store, "reports.parquet") | list_part_files(
        store, PROCESSED_DOCUMENTS
    )
    assert documents(store) == [(A, 12, "draw"), (B, 12, "draw")]

    processing.resign_stored_reports(
        spark, inputs(), out_dir=store.root, rules=SignatureRules(irrelevant=["draw"])
    )
    assert documents(store) == [(A, 12, "main"), (B, 12, "main")]


def test_latest_subscription_status_wins_when_visits_arrive_out_of_order(
    spark, inputs, store
):
    def make_visit(visit_id, hour, status, token="t"):
        return {
            "visit_id": visit_id,
            "visited_at": march_datetime(5, hour),
            "token": token,
            "status": status,
        }

    contacts = [
        {"contact_id": n, "email": f"{token}@x.example", "subscribe_token": token}
        for n, token in enumerate("tu")
    ]
    first_batch = [
        make_visit(1, 9, "true"),
        make_visit(2, 9, "True"),
        make_visit(3, 10, ""),
        make_visit(4, 1, "true", "T"),
        make_visit(5, 1, "false", None),
    ]
    for visits in (
        first_batch,
        [make_visit(6, 8, "true"), *first_batch[:1], *first_batch[3:]],
    ):
        input_dir = inputs(email_contacts=contacts, subscription_visits=visits)
        result_df = campaigns.apply_subscription_changes(
            spark, input_dir, out_dir=store.root
        )
    assert values(result_df.drop("email")) == [
        (0, None, False, 3, march_datetime(5, 9)),
        (1, None, None, 0, None),
    ]
    assert values(store[tables.CONTACTS].read(), "email", "subscribe_status") == [
        ("t@x.example", False),
        ("u@x.example", None),
    ]
    assert values(store[tables.REJECTED_VISITS].read(), "visit_id", "reason") == [
        (4, "unknown token"),
        (5, "missing token"),
    ]


def test_incremental_correlation_history_matches_single_run_and_drops_emptied_days(
    spark, inputs, store, tmp_path
):
    def make_daily_reports(day_of_month, num_with_module):
        dumps = [stack(modules=["x.dll"] * (n < num_with_module)) for n in range(20)]
        return [
            report(
                100 * day_of_month + n,
                march_datetime(day_of_month),
                signature="ab"[n // 10],
                dump=dump,
            )
            for n, dump in enumerate(dumps)
        ]

    def update(input_dir, day_of_month):
        day = date(2024, 3, day_of_month)
        return correlations.update_correlation_history(
            spark, input_dir, out_dir=store.root, first_day=day, last_day=day
        )

    input_dir = inputs(
        reports=make_daily_reports(5, 5)
        + make_daily_reports(6, 5)
        + make_daily_reports(7, 0)
    )
    single_run_store = Store(spark, str(tmp_path / "at_once"))
    correlations.update_correlation_history(
        spark, input_dir, out_dir=single_run_store.root
    )
    correlations.update_correlation_history(
        spark, input_dir, out_dir=store.root, first_day=date(2024, 3, 6)
    )
    columns = (
        "crash_group",
        "item",
        "days_tested",
        "days_flagged",
        "peak_gap",
        "peak_date",
    )
    assert values(update(input_dir, 5), *columns) == [
        ("a|FAULT", "x.dll", 3, 2, 0.25, date(2024, 3, 5))
    ]
    for spec in (tables.TESTED_GROUPS, tables.GROUP_CPUS, tables.FLAGGED_MODULES):
        assert_same_rows(store[spec].read(), single_run_store[spec].read())
    assert values(update(inputs(), 5), *columns) == [
        ("a|FAULT", "x.dll", 2, 1, 0.25, date(2024, 3, 6))
    ]
    assert values(
        store[tables.FLAGGED_MODULES].read(), "item_version", "group_with"
    ) == [("1.0", 5), (None, 5)]


def test_first_builds_are_recomputed_only_for_changed_groups(spark, inputs, store):
    def update(*rows, target=store.root):
        input_dir = inputs(reports=rows, product_versions=CATALOG)
        return facts.update_signature_first_builds(spark, input_dir, out_dir=target)

    first_batch = [
        report(1, march_datetime(5), signature="old"),
        report(2, march_datetime(20), build="7"),
        report(3, march_datetime(26), signature=""),
    ]
    second_batch = [
        report(4, march_datetime(12), build="9"),
        report(5, march_datetime(27), signature=""),
    ]
    update(*first_batch)
    sightings_path, rollup_path = (
        store[spec].path for spec in (tables.BUILD_SIGHTINGS, tables.FIRST_BUILDS)
    )
    with unreadable(
        f"{sightings_path}/week=2024-03-04",
        f"{rollup_path}/week=2024-03-04",
        f"{rollup_path}/week=2024-03-25",
    ):
        merged_df = update(*second_batch)
    assert_same_rows(merged_df, update(*first_batch, *second_batch, target=None))
    assert values(
        merged_df.where("build_count = 2"), "first_report", "first_build"
    ) == [(march_datetime(12), 7)]
