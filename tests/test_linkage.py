from datetime import timedelta

from crashlens.operators.duplicates import find_duplicates
from crashlens.queries import linkage
from crashlens.sources import tables
from tests.rows import crash_id, march_datetime, report, table, values


def test_duplicates_match_original_within_one_minute_tolerance(spark):
    def make_report(report_id, offset_seconds, install_age, uptime, **columns):
        crash_time = (
            None
            if offset_seconds is None
            else march_datetime(12, 10) + timedelta(seconds=offset_seconds)
        )
        return report(
            report_id,
            client_crash_date=crash_time,
            install_age=install_age,
            uptime=uptime,
            **columns
        )

    original = make_report(9, 0, 1000, 500)
    duplicates = [
        make_report(1, 100, 1160, 540),
        make_report(2, 100, 1100, 59),
        make_report(3, None, None, None),
    ]
    non_duplicates = [
        make_report(4, 100, 1161, 600),
        make_report(5, 100, 1100, 60),
        make_report(6, None, 1000, 500),
        make_report(7, 1, 1001, 501, url=""),
    ]
    result_df = find_duplicates(
        table(spark, "reports", [original, *duplicates, *non_duplicates])
    )
    assert values(result_df, "uuid", "duplicate_of") == [
        (crash_id(i), crash_id(9)) for i in (1, 2, 3, 9)
    ]


def test_duplicate_window_bounds_are_inclusive(spark):
    rows = [
        report(1, march_datetime(12, 10)),
        report(2, march_datetime(12, 11)),
        report(3, march_datetime(12, 12, micros=1)),
    ]
    assert values(find_duplicates(table(spark, "reports", rows)), "uuid") == [
        crash_id(1),
        crash_id(2),
    ]


def test_stored_duplicate_links_are_not_overwritten_by_later_runs(spark, inputs, store):
    input_dir = inputs(
        reports=[
            report(i, march_datetime(12, 10, 5) + timedelta(minutes=30 * i))
            for i in range(3)
        ]
    )
    linkage.find_duplicate_reports(
        spark,
        input_dir,
        out_dir=store.root,
        start=march_datetime(12, 11),
        end=march_datetime(12, 11, 30),
    )
    stored_df = linkage.find_duplicate_reports(spark, input_dir, out_dir=store.root)
    assert values(stored_df, "uuid", "duplicate_of") == [
        (crash_id(a), crash_id(b)) for a, b in ((0, 0), (1, 1), (2, 1))
    ]


def test_multi_hour_crash_loop_resolves_to_single_root(spark, inputs):
    crash_loop_rows = [
        report(i, march_datetime(12, 0, 5) + timedelta(minutes=30 * i))
        for i in range(40)
    ]
    roots_df = linkage.duplicate_chain_roots(spark, inputs(reports=crash_loop_rows))
    assert values(roots_df) == [(crash_id(i), crash_id(0), i, 40) for i in range(40)]


def bug(bug_id, hour, signature_markers, status="NEW"):
    return {
        "bug_id": bug_id,
        "fetched_at": march_datetime(5, hour),
        "bug_status": status,
        "cf_crash_signature": signature_markers,
    }


def test_bug_sync_applies_feed_updates_incrementally(spark, inputs, store):
    reports = [report(1, signature="a"), report(2, signature="b")]
    first_batch = [
        bug(1, 1, "[@ a ]"),
        bug(2, 1, "[@ a ] [@ b ]"),
        bug(3, 1, "[@ b ]"),
        bug(4, 1, "[@ b ]"),
    ]
    second_batch = [
        bug(1, 2, "[@ b ]", "RESOLVED"),
        bug(2, 2, "[@ unclosed"),
        bug(3, 2, "[@ unseen ]"),
        bug(5, 2, "[@ unseen ]"),
    ]

    def run_sync(feed):
        links_df = linkage.sync_bug_links(
            spark, inputs(reports=reports, bug_feed=feed), out_dir=store.root
        )
        return values(links_df, "bug_id", "signature", "bug_status")

    assert len(run_sync(first_batch)) == 5
    for feed in (first_batch + second_batch, first_batch):
        assert run_sync(feed) == [(1, "b", "RESOLVED"), (4, "b", "NEW")]
        assert values(store[tables.BUGS].read(), "bug_id") == [1, 3, 4]
        assert store.progress("sync_bugs") == march_datetime(5, 2)


def test_bug_feed_csv_supports_quoted_multiline_fields(spark, inputs, tmp_path):
    (tmp_path / "bugs.csv").write_text(
        "bug_id,bug_status,resolution,short_desc,cf_crash_signature\n"
        '7,NEW,,"says ""no"",\ntwice","[@ draw() ]\n[@ draw()]"\n'
    )
    links_df = linkage.sync_bug_links(
        spark, inputs(reports=[report(1)]), feed_csv=str(tmp_path / "bugs.csv")
    )
    assert values(links_df) == [(7, "draw()", "NEW", "", 'says "no",\ntwice')]
