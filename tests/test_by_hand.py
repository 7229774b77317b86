"""Tests with hand-computed results for small inputs covering ties, nulls and range boundaries."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from crashlens.queries import (
    campaigns,
    catalog,
    facts,
    linkage,
    operations,
    processing,
    search,
    trends,
    urls,
)
from tests.rows import (
    crash_id,
    march_datetime,
    report,
    stack,
    submission,
    values,
    version,
)

A, B, C, D = (crash_id(number) for number in (1, 2, 3, 4))
APRIL_START = datetime(2024, 4, 1, tzinfo=UTC)
ONE_MICROSECOND = timedelta(microseconds=1)
CATALOG = [version(1), version(2, "manual")]


def day(day_of_month):
    return date(2024, 3, day_of_month)


def make_numbered_reports(*rows):
    """Build reports numbered from 1, each from a dict of column overrides and an optional `at` timestamp."""
    return [report(number, **columns) for number, columns in enumerate(rows, 1)]


def walked(*stack_texts):
    return [
        {"uuid": crash_id(number), "exit_code": 0, "stack_text": text}
        for number, text in enumerate(stack_texts, 1)
    ]


def usage(day_of_month, adu_count, platform="Windows"):
    product_fields = {
        "product_name": "Quillon",
        "product_version": "11.0",
        "build_channel": "release",
    }
    return product_fields | {
        "adu_date": day(day_of_month),
        "product_os_platform": platform,
        "adu_count": adu_count,
    }


def test_crash_date_falls_back_from_crash_time_to_timestamp_to_submission_time(
    spark, inputs
):
    noon = int(march_datetime(12, 12).timestamp())
    timings = {
        "CrashTime": f"{noon}999",
        "StartupTime": noon + 5,
        "InstallTime": noon - 70,
        "SecondsSinceLastCrash": 9,
    }
    raw_crashes = [
        submission(
            1,
            A,
            **timings,
            BuildID="2024030123",
            EMCheckCompatibility="TRUE",
            Version="v" * 17,
        ),
        submission(
            2,
            B,
            CrashTime="-1",
            timestamp=f"{noon}.9",
            StartupTime=noon - 4,
            BuildID="2024030124",
        ),
        submission(
            3,
            C,
            ReleaseChannel="",
            EMCheckCompatibility="yes",
            SecondsSinceLastCrash="1" * 11,
        ),
        submission(4, D, ProductName=""),
    ]
    columns = "version release_channel client_crash_date uptime install_age last_crash build_date addons_checked"
    assert values(
        processing.normalize_reports(spark, inputs(raw_crashes=raw_crashes)),
        "uuid",
        *columns.split(),
    ) == [
        (
            A,
            "v" * 16,
            "unknown",
            march_datetime(12, 12),
            0,
            70,
            9,
            march_datetime(1, 23),
            True,
        ),
        (B, "11.0", "unknown", march_datetime(12, 12), 4, 4, None, None, None),
        (C, "11.0", "", march_datetime(12, 10, 5), 0, 0, None, None, False),
    ]


def test_headers_and_modules_are_parsed_up_to_first_blank_line(spark, inputs):
    stack_text = (
        "OS|Old|1\nOS| Linux ||x\nos|No|2\nCPU|x86||4\nshort|line\nCrash|SEGV|0x1|-1\n"
        "Module|a.so||a.dbg|ID|1|2| 1 |more\r\nModule||\n \t\nOS|Late|3\nModule|late.so|1"
    )
    data_dir = inputs(stack_dumps=walked(stack_text, None))
    assert values(processing.parse_stack_headers(spark, data_dir)) == [
        (A, "Linux", None, "x86", "4", "4", "SEGV", "0x1", None, 1),
        (B, *[None] * 8, 0),
    ]
    assert values(processing.extract_modules(spark, data_dir)) == [
        (A, 0, "a.so", None, "a.dbg", "ID", "1", "2", True),
        (A, 1, *[None] * 6, False),
    ]


def test_plugin_search_matches_literally_and_distinguishes_null_from_empty(
    spark, inputs
):
    plugin = {
        "process_type": "plugin",
        "plugin_name": "Web Player",
        "plugin_filename": "npweb",
    }
    rows = make_numbered_reports(
        plugin | {"hangid": ""},
        plugin,
        plugin | {"plugin_name": "player", "plugin_version": ""},
        plugin | {"process_type": "Plugin"},
        plugin | {"plugin_name": None, "plugin_filename": "xlib"},
    )
    assert values(
        search.search_plugin_crashes(spark, inputs(reports=rows)).drop(
            "signature", "plugin_filename"
        )
    ) == [
        ("file", "Web Player", None, 2, 1),
        ("file", "player", "", 1, 0),
        ("name", "Web Player", None, 2, 1),
    ]


def test_comments_in_two_week_window_are_sorted_by_email_with_nulls_last(spark, inputs):
    rows = make_numbered_reports(
        {"at": march_datetime(18), "user_comments": "first day", "email": ""},
        {"at": APRIL_START, "user_comments": "", "email": "b"},
        {
            "at": march_datetime(20),
            "user_comments": "no clock",
            "email": "b",
            "client_crash_date": None,
        },
        {"at": march_datetime(20), "user_comments": "own list", "signature": None},
        {"at": march_datetime(18) - ONE_MICROSECOND, "user_comments": "early"},
        {"at": APRIL_START + ONE_MICROSECOND, "user_comments": "late"},
        {"at": march_datetime(20)},
    )
    comments_df = search.list_signature_comments(spark, inputs(reports=rows))
    assert values(
        comments_df, "signature", "list_position", "email", "user_comments"
    ) == [
        ("draw()", 1, "b", ""),
        ("draw()", 2, "b", "no clock"),
        ("draw()", 3, None, "first day"),
        (None, 1, None, "own list"),
    ]


def test_recent_builds_are_filtered_and_sorted_by_first_fetch_time(spark, inputs):
    fetches = [
        (march_datetime(25) - ONE_MICROSECOND, 1),
        (march_datetime(26), 1),
        (march_datetime(25), 2),
        (APRIL_START, 4),
        (APRIL_START, 3),
        (APRIL_START + ONE_MICROSECOND, 5),
    ]
    link = "q-1.0.en-US.mac.txt"
    pages = [
        {
            "run_id": run_id,
            "fetched_at": fetched_at,
            "file_path": f"q/nightly/{name}",
            "body": body,
        }
        for run_id, (fetched_at, build_id) in enumerate(fetches)
        for name, body in (
            ("", f'<a href="{link}">'),
            (link, f"{build_id} repo/rev{build_id}"),
        )
    ]
    builds_df = catalog.recent_builds(spark, inputs(build_files=pages))
    assert values(builds_df, "list_position", "build_id", "platform_changeset") == [
        (1, 3, "rev3"),
        (2, 4, "rev4"),
        (3, 2, "rev2"),
    ]


def test_featured_versions_fall_back_to_latest_current_version_per_build_type(
    spark, inputs
):
    versions = [
        version(1, name="9.0", start_date=day(31)),
        version(
            2,
            name="10.0",
            end_date=day(31),
            builds=[{"build_id": 7}, {"build_id": None}, {"build_id": 7}],
        ),
        version(3, name="12.0", end_date=day(30), featured=True),
        version(4, "manual", "10.0"),
        version(5, "manual", "13.0", start_date=None),
        version(6, "manual", "odd version", build_type="Nightly"),
    ]
    current_df = catalog.current_versions(spark, inputs(product_versions=versions))
    assert values(
        current_df, "product_version_id", "build_ids", "is_current", "is_featured"
    ) == [
        (1, [], True, False),
        (2, [7], True, True),
        (3, [], False, False),
        (5, [], False, False),
        (6, [], True, True),
    ]


def test_top_versions_exclude_day_boundaries_and_include_two_betas(spark, inputs):
    version_names = ["3b1"] * 3 + ["2"] * 2 + ["1", "1", "4", "5b1", "6b1"]
    rows = [
        {"version": name, "at": march_datetime(31, 12)} for name in version_names
    ] + [
        {"version": "6b1", "at": timestamp}
        for timestamp in (march_datetime(31), APRIL_START)
    ]
    assert values(
        catalog.busiest_versions(
            spark, inputs(reports=make_numbered_reports(*rows))
        ).drop("product")
    ) == [
        ("1", 2, 2, False),
        ("2", 2, 3, False),
        ("3b1", 3, 1, True),
        ("5b1", 1, 5, True),
    ]


def test_version_resolution_matches_betas_by_build_and_breaks_ties_by_lowest_id(
    spark, inputs
):
    builds = [
        {"build_id": 42, "platform": "mac"},
        {"build_id": 42, "platform": "win32"},
    ]
    versions = [
        version(5),
        version(3),
        version(
            7, name="11.0b1", release_version="11.0", build_type="Beta", builds=builds
        ),
    ]
    rows = make_numbered_reports(
        {"release_channel": None, "product": "QUILLON", "os_name": " mac"},
        {"release_channel": "BETA", "build": "0042", "os_name": "macOS"},
        {"release_channel": "nightly-ux", "os_name": None},
        {"release_channel": "beta", "build": "43"},
    )
    resolved_df = catalog.resolve_report_versions(
        spark, inputs(reports=rows, product_versions=versions)
    )
    assert values(
        resolved_df, "uuid", "channel", "os_family", "product_version_id"
    ) == [
        (A, "Release", " mac", 3),
        (B, "Beta", "Mac OS X", 7),
        (C, "Nightly", None, 3),
    ]


def test_os_version_numbers_above_999_are_treated_as_missing(spark, inputs):
    os_versions = [
        ("windows", "999.999 x"),
        ("WINDOWS NT", "6.1000"),
        ("Windows", "6"),
        ("Mac", "1000.5"),
        ("Linux", None),
        ("Sun", "1.1"),
    ]
    rows = make_numbered_reports(
        *(
            {"os_name": os_name, "os_version": os_version}
            for os_name, os_version in os_versions
        )
    )
    assert values(catalog.os_versions(spark, inputs(reports=rows))) == [
        ("Linux", 0, 0),
        ("Mac OS X", 0, 0),
        ("Windows", 6, 0),
        ("Windows", 999, 999),
    ]


def test_hang_reports_are_paired_within_one_day_of_crash_id_date(spark, inputs):
    plugin = {"hangid": "h", "process_type": "plugin", "signature": None}
    rows = [
        report(1, march_datetime(12, 23), hangid="h"),
        report(2, march_datetime(11), **plugin),
        report(3, march_datetime(13), **plugin),
        report(4, march_datetime(13) + ONE_MICROSECOND, **plugin, uuid="no date"),
        report(5, hangid=""),
        report(6, hangid=""),
    ]
    data_dir = inputs(reports=rows)
    early_id = crash_id(2, 11)
    late_id = crash_id(3, 13)
    assert values(linkage.hang_pairs(spark, data_dir), "uuid", "paired_uuid") == [
        (A, early_id),
        (A, late_id),
        (late_id, A),
        (late_id, "no date"),
    ]
    assert values(linkage.hang_pair_signatures(spark, data_dir)) == [
        ("Quillon", "draw()", None, None, 2, 1)
    ]


def test_sort_order_of_bugs_and_versions_per_signature(spark, inputs):
    bug_states = [
        ("RESOLVED", " FIXED", "[@ a ][@ b ]"),
        ("NEW", None, "[@ a ]"),
        (None, "MOVED", "[@ a ]"),
        ("new", "", "[@ a ][@ x ]"),
    ]
    bug_feed = [
        {
            "bug_id": bug_id,
            "fetched_at": march_datetime(5),
            "bug_status": status,
            "resolution": resolution,
            "cf_crash_signature": signatures,
        }
        for bug_id, (status, resolution, signatures) in enumerate(bug_states, 1)
    ]
    rows = make_numbered_reports(
        {"signature": "a", "at": march_datetime(9), "build": "100"},
        {"signature": "a", "at": march_datetime(8), "version": "9.0", "build": "99"},
        {"signature": "a", "at": march_datetime(7), "product": "Pipwren", "build": "x"},
        {"signature": "b", "version": "unknown"},
        {"signature": None, "at": march_datetime(6), "build": None},
    )
    versions = [version(1), version(2, name="9.0"), version(3, product_name="Pipwren")]
    data_dir = inputs(reports=rows, bug_feed=bug_feed, product_versions=versions)
    bugs_df = linkage.bugs_for_signatures(spark, data_dir)
    assert values(
        bugs_df, "signature", "list_position", "bug_id", "is_open", "related_signatures"
    ) == [
        ("a", 1, 3, False, []),
        ("a", 2, 2, True, []),
        ("a", 3, 4, False, []),
        ("a", 4, 1, False, ["b"]),
        ("b", 1, 1, False, ["a"]),
    ]
    assert values(facts.signature_catalog(spark, data_dir)) == [
        ("", "Quillon", march_datetime(6), 1, ["11.0"], march_datetime(6), None, 0, []),
        (
            "a",
            "Pipwren",
            march_datetime(7),
            1,
            ["11.0"],
            march_datetime(7),
            99,
            4,
            [1, 2, 3, 4],
        ),
        (
            "a",
            "Quillon",
            march_datetime(8),
            2,
            ["9.0", "11.0"],
            march_datetime(7),
            99,
            4,
            [1, 2, 3, 4],
        ),
    ]


def test_throttle_adjusted_rate_is_computed_per_crash_type(spark, inputs):
    plugin = {"process_type": "plugin"}
    rows = make_numbered_reports(
        {},
        {},
        plugin,
        {"hangid": "h"},
        *[plugin | {"hangid": "h"}] * 3,
        {"os_name": "Linux"},
    )
    data_dir = inputs(
        reports=rows,
        raw_adu=[usage(12, 8)],
        product_versions=[version(1, throttle=Decimal(50))],
    )
    assert values(facts.crashes_by_type(spark, data_dir)) == [
        (1, day(12), "Lin", 0, 0.5, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        (1, day(12), "Win", 8, 0.5, 2, 0.5, 1, 0.25, 1, 0.25, 1, 0.25, 3, 0.75),
    ]


def test_crash_rate_is_null_without_users_and_zero_without_crashes(spark, inputs):
    rows = make_numbered_reports(
        {"at": march_datetime(10)},
        {"at": march_datetime(10), "process_type": "plugin"},
        {"at": march_datetime(11)},
    )
    data_dir = inputs(
        reports=rows,
        raw_adu=[usage(10, 20), usage(10, 30, "Linux"), usage(12, 5)],
        product_versions=[version(1)],
    )

    def collect_rates(group_by):
        return [
            row[-1]
            for row in values(facts.crash_rate_series(spark, data_dir, by=group_by))
        ]

    assert collect_rates("version") == [4, None, 0]
    assert collect_rates("os") == [10, None, 0]
    assert collect_rates("kind") == [2, None, 0, 2, None, 0]


def test_time_before_failure_covers_start_date_through_day_sixty(spark, inputs):
    start = march_datetime(1)
    end = march_datetime(1) + timedelta(days=60)
    uptimes = [
        (start - ONE_MICROSECOND, 1),
        (start, 30),
        (start, None),
        (end, 7),
        (end + timedelta(days=1), 1),
    ]
    rows = make_numbered_reports(
        *({"at": timestamp, "uptime": uptime} for timestamp, uptime in uptimes),
        {"os_name": "Mac OS X"},
    )
    data_dir = inputs(
        reports=rows, product_versions=[version(2, "manual", end_date=day(2))]
    )
    uptime_df = facts.time_before_failure(
        spark,
        data_dir,
        products=["Quillon"],
        versions=["11.0"],
        os_names=["Windows NT"],
    )
    assert values(
        uptime_df, "report_date", "report_count", "uptime_sum", "mean_uptime"
    ) == [(day(1), 2, 30, 15), (end.date(), 1, 7, 7)]


def test_signature_profiles_and_build_frequency_handle_ties_and_missing_signatures(
    spark, inputs
):
    build_fields = {"build_date": march_datetime(1, 23)}
    rows = make_numbered_reports(
        build_fields | {"os_name": "Linux", "version": "2"},
        build_fields | {"os_name": "Mac OS X", "version": "10"},
        build_fields | {"os_name": "Linux", "signature": ""},
        build_fields | {"os_name": "linux", "signature": None},
    )
    data_dir = inputs(reports=rows)
    assert values(facts.signature_profiles(spark, data_dir).drop("top_product")) == [
        ("", 1, 0, 0, 1, "Linux", "11.0", 1),
        ("draw()", 2, 0, 1, 1, "Mac OS X", "10", 1),
        (None, 1, 0, 0, 0, None, "11.0", 1),
    ]
    assert values(facts.build_frequency(spark, data_dir).drop("product")) == [
        (day(1), "", 1, 4, 0.25, 0, 0, 1, 0, 0, 0.5),
        (day(1), "draw()", 2, 4, 0.5, 0, 1, 1, 0, 1, 0.5),
    ]


def test_tied_counts_share_rank_and_daily_history_range_is_inclusive(spark, inputs):
    rows = make_numbered_reports(
        {"at": march_datetime(4)},
        {"at": march_datetime(4), "process_type": "plugin"},
        {"at": march_datetime(4), "signature": "b"},
        {"at": APRIL_START - ONE_MICROSECOND},
        {"at": APRIL_START - ONE_MICROSECOND},
        {"at": march_datetime(4) - ONE_MICROSECOND},
        {"at": APRIL_START},
    )
    data_dir = inputs(reports=rows, product_versions=CATALOG)
    ranked_df = trends.signature_rankings(spark, data_dir).where(
        "report_date = '2024-03-04' AND channel IS NULL"
    )
    assert values(
        ranked_df,
        "ranking_level",
        "signature",
        "process_type",
        "report_count",
        "daily_rank",
        "total_reports",
    ) == [
        ("all", "b", None, 1, 2, 3),
        ("all", "draw()", None, 2, 1, 3),
        ("process_type", "b", "Browser", 1, 1, 3),
        ("process_type", "draw()", "Browser", 1, 1, 3),
        ("process_type", "draw()", "plugin", 1, 1, 3),
    ]
    assert values(
        trends.signature_daily_history(spark, data_dir, signatures=["draw()"])
    ) == [
        ("draw()", day(4), 2, 0.5, 2),
        ("draw()", day(31), 2, 0.5, 1),
    ]


def test_history_buckets_are_end_inclusive_and_zero_fill_missing_signatures(
    spark, inputs
):
    crashes = [
        (march_datetime(25) - ONE_MICROSECOND, "early"),
        (march_datetime(25), "a"),
        (march_datetime(25, 11, 59), None),
        (march_datetime(25, 12), "a"),
    ]
    data_dir = inputs(
        reports=make_numbered_reports(
            *(
                {"at": timestamp, "signature": signature}
                for timestamp, signature in crashes
            )
        ),
        product_versions=CATALOG,
    )
    expected = [
        (2, "a", march_datetime(25, 12), 1, 2, 0.5),
        (2, "a", march_datetime(26), 1, 1, 1),
        (2, None, march_datetime(25, 12), 1, 2, 0.5),
        (2, None, march_datetime(26), 0, 1, 0),
    ]
    assert values(trends.signature_history(spark, data_dir)) == expected
    assert (
        values(
            trends.signature_history(spark, data_dir, version_ids=[2], signatures=["a"])
        )
        == expected[:2]
    )


def test_top_changers_sums_rank_changes_across_versions_and_drops_zero_totals(
    spark, inputs
):
    weekly_signatures = {
        ("11.0", 24): "aaabbc",
        ("11.0", 31): "cccbba",
        ("9.0", 24): "cccaab",
        ("9.0", 31): "aaabbc",
    }
    rows = make_numbered_reports(
        *(
            {
                "version": version_name,
                "at": march_datetime(day_of_month),
                "signature": signature,
            }
            for (version_name, day_of_month), signatures in weekly_signatures.items()
            for signature in signatures
        )
    )
    changers_df = trends.top_changers(
        spark,
        inputs(reports=rows, product_versions=[version(1), version(2, name="9.0")]),
    )
    assert values(changers_df.drop("product_name")) == [
        (1, "down", 1, "a", -2, 2),
        (1, "up", 1, "c", 2, 0),
        (2, "down", 1, "c", -2, 2),
        (2, "up", 1, "a", 1, 0),
        (2, "up", 2, "b", 1, 1),
        (None, "down", 1, "a", -1, 1),
        (None, "up", 1, "b", 1, 1),
    ]


def test_triage_counts_duplicates_and_bugs_and_breaks_module_ties_by_name(
    spark, inputs
):
    rows = make_numbered_reports(
        *[{"dump": stack(modules=["z.dll", "y.dll"])}] * 10, {"signature": "lone"}
    )
    bug_feed = [
        {
            "bug_id": bug_id,
            "fetched_at": march_datetime(5),
            "bug_status": status,
            "cf_crash_signature": "[@ draw() ]",
        }
        for bug_id, status in enumerate(["NEW", None, "RESOLVED"])
    ]
    triage_df = trends.triage_top_crashers(
        spark, inputs(reports=rows, bug_feed=bug_feed, product_versions=CATALOG)
    )
    assert values(triage_df) == [
        (1, "draw()", 0, 10, "new", 9, 1, 2, "y.dll"),
        (1, "lone", 1, 1, "new", 0, 0, 0, None),
    ]


def test_domains_roll_up_to_longest_matching_site_and_are_masked_after_ranking(
    spark, inputs
):
    crash_urls = [
        "http://a.x.example/2",
        "http://a.x.example/1?q",
        "http://x.example",
        "http://ax.example",
        "http://u@x",
    ]
    rows = make_numbered_reports(
        *({"url": url, "at": march_datetime(18)} for url in crash_urls),
        {"url": "http://old.example", "at": march_datetime(18) - ONE_MICROSECOND},
    )
    sites = [
        {"site_domain": "x.example", "site_rank": 5},
        {"site_domain": "a.x.example", "site_rank": None},
    ]
    data_dir = inputs(reports=rows, product_versions=CATALOG, top_sites=sites)
    assert values(urls.top_domains(spark, data_dir).drop("product_version_id")) == [
        ("domain", 1, "a.x.example", 2, None),
        ("domain", 2, "ax.example", 1, None),
        ("domain", 3, "username_detected_BLOCKED", 1, None),
        ("domain", 4, "x.example", 1, 5),
        ("site", 1, "a.x.example", 2, None),
        ("site", 2, "x.example", 1, 5),
    ]
    columns = ("list_name", "shown_url", "signature", "list_position")
    second_page_df = urls.url_drilldown(
        spark, data_dir, domains=["a.x.example"], size=1, page=2
    )
    assert values(second_page_df, *columns) == [("urls", crash_urls[0], None, 2)]
    assert values(
        urls.url_drilldown(spark, data_dir, of_urls=crash_urls[:1]), *columns
    ) == [("signatures", crash_urls[0], "draw()", 1)]


def test_submissions_are_aggregated_by_process_type_and_thread_count(spark, inputs):
    accepted_product = {"ProductName": "Pipwren"}
    raw_crashes = [
        submission(1, A, dump=b"", **accepted_product, ProcessType="plugin", HangID=""),
        submission(
            2,
            B,
            dump=b"123",
            **accepted_product,
            ProcessType="Plugin",
            submitted_timestamp="2024-03-12T10:05:59.9",
        ),
        submission(
            3, C, dump=None, ProductName="Other", ProcessType="default", HangID="h"
        ),
        submission(
            4,
            D,
            **accepted_product,
            ProcessType="content",
            submitted_timestamp="2024-03-12T10:06:00",
        ),
    ]
    two_threads = "\n0|0|||||\n7|0|||||\n00|1|||||"
    data_dir = inputs(
        raw_crashes=raw_crashes,
        stack_dumps=walked(two_threads, two_threads, two_threads, None),
    )
    counters_df = (
        operations.submission_counters(spark, data_dir)
        .where("grain IN ('minute', 'month')")
        .drop("grain")
    )
    assert values(counters_df) == [
        ("2024-03", 4, 3, 1, 1, 0, 1, 1),
        ("2024-03-12T10:05", 3, 2, 1, 1, 0, 0, 1),
        ("2024-03-12T10:06", 1, 1, 0, 0, 0, 1, 0),
    ]
    assert values(operations.threads_vs_dump_size(spark, data_dir)) == [
        (0, 1, 4, 4, 4),
        (2, 2, 0, 3, 1.5),
    ]


def job(job_id, processor_id, queued_minute, started_minute, completed_minute):
    timestamps = (
        None if minute is None else march_datetime(25, 0, minute)
        for minute in (queued_minute, started_minute, completed_minute)
    )
    columns = ("job_id", "processor_id", "queued_at", "started_at", "completed_at")
    return dict(zip(columns, (job_id, processor_id, *timestamps), strict=True))


def test_job_completed_at_snapshot_time_counts_as_recent_not_waiting(spark, inputs):
    jobs = [job(1, 1, 0, 4, 5), job(2, None, 5, None, 15), job(3, 2, None, None, None)]
    options = {"as_of": march_datetime(25, 0, 15), "period": timedelta(minutes=15)}
    assert values(
        operations.record_processing_health(
            spark, inputs(processor_jobs=jobs), **options
        )
    ) == [
        (
            march_datetime(25, 0, 5),
            march_datetime(25, 0, 5),
            march_datetime(25, 0, 5),
            1,
            1,
            60,
            300,
            "grumpy",
        ),
        (
            march_datetime(25, 0, 10),
            march_datetime(25, 0, 5),
            march_datetime(25, 0, 5),
            1,
            0,
            0,
            0,
            "happy",
        ),
        (
            march_datetime(25, 0, 15),
            march_datetime(25, 0, 15),
            None,
            0,
            0,
            0,
            600,
            "deathly",
        ),
    ]


def test_processor_lags_only_when_more_than_one_stddev_below_mean(spark, inputs):
    jobs = [
        job(1, 1, 0, 0, 2),
        job(2, 2, 0, None, 2),
        job(3, 3, 0, 3, 3),
        job(4, 4, 0, 0, 30),
    ]
    throughput_df = operations.rolling_throughput(
        spark, inputs(processor_jobs=jobs), minutes=2
    )
    assert [(timestamp.minute, *rest) for timestamp, *rest in values(throughput_df)][
        :8
    ] == [
        (3, 1, 1, 120, False),
        (3, 2, 1, 0, False),
        (3, 3, 0, 0, False),
        (3, 4, 0, 0, False),
        (4, 1, 1, 120, False),
        (4, 2, 1, 0, False),
        (4, 3, 1, 0, False),
        (4, 4, 0, 0, True),
    ]
    assert sorted(
        {timestamp.minute for timestamp in values(throughput_df, "minute_start")}
    ) == [3, 4, 5, 31, 32]


def test_campaign_volume_total_deduplicates_emails_across_versions(spark, inputs):
    email_versions = [
        ("a@b.cd", "1"),
        ("a@b.cd", "2"),
        ("A@b.cd", "2"),
        ("a@b.c", "2"),
        ("a.bc@d", "2"),
        (None, "3"),
    ]
    rows = make_numbered_reports(
        *(
            {"email": email, "version": version_name}
            for email, version_name in email_versions
        ),
        {"email": "x@y.zz", "signature": None},
    )
    assert values(
        campaigns.campaign_volume(spark, inputs(reports=rows)), "version", "email_count"
    ) == [("1", 1), ("2", 2), (None, 2)]
