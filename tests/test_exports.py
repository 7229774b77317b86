import csv
import gzip
import json
from datetime import date
from pathlib import Path

import pytest

from crashlens.operators.correlation_text import ALL_REPORTS
from crashlens.operators.details import NO_PARTNER_NOTE
from crashlens.operators.sheets import EXTRACT_COLUMNS
from crashlens.queries import correlations, exports, facts, operations
from crashlens.session import overridden
from crashlens.sources import tables
from crashlens.sources.exports import read_delimited
from tests.comparison import assert_same_rows
from tests.rows import (
    crash_id,
    march_datetime,
    report,
    stack,
    submission,
    values,
    version,
)


def read_part_file_lines(store, pattern):
    """Return a list of lines for each matching part file, sorted by file path."""
    files = sorted(Path(store.root).glob(f"{pattern}/part-*"))
    contents = (
        (
            gzip.decompress(file.read_bytes())
            if file.suffix == ".gz"
            else file.read_bytes()
        )
        for file in files
    )
    return [content.decode().splitlines() for content in contents]


def read_csv_records(store, pattern, **dialect):
    return [
        record
        for lines in read_part_file_lines(store, pattern)
        for record in csv.DictReader(lines, **dialect)
    ]


def test_daily_extract_is_sorted_and_public_copy_redacts_url_and_email(
    spark, inputs, store
):
    pii_fields = {
        "url": "http://a.example/",
        "email": "a@b.example",
        "user_comments": "one\ttwo\r\nthree",
    }
    rows = [
        report(hour, march_datetime(12, hour), **pii_fields) for hour in (9, 3, 23, 0)
    ] + [report(30, march_datetime(13))]
    exports.daily_crash_extract(spark, inputs(reports=rows), out_dir=store.root)
    private, public = (
        read_csv_records(
            store, f"crash_extract/{visibility}/*=2024-03-12", delimiter="\t"
        )
        for visibility in ("private", "public")
    )
    assert tuple(private[0]) == EXTRACT_COLUMNS
    assert [record["date_processed"] for record in private] == [
        f"20240312{hour:02d}00" for hour in (0, 3, 9, 23)
    ]
    columns = ("url", "email", "user_comments", "branch", "bug_list")
    assert [private[0][name] for name in columns] == [
        "http://a.example/",
        "yes",
        "one two | three",
        r"\N",
        "",
    ]
    assert [public[0][name] for name in columns] == [
        "URL (removed)",
        "",
        "one two | three",
        r"\N",
        "",
    ]

    rerun_dir = inputs(reports=[report(1), report(2, product="Other")])
    exports.daily_crash_extract(
        spark,
        rerun_dir,
        out_dir=store.root,
        day=date(2024, 3, 12),
        products=["Quillon"],
    )
    timestamps = [
        record["date_processed"]
        for record in read_csv_records(store, "crash_extract/public/*", delimiter="\t")
    ]
    assert timestamps == ["202403121005", "202403130000"]


def test_export_by_day_overwrites_partition_but_export_by_id_does_not(
    spark, inputs, store
):
    def export(rows, **options):
        return values(
            exports.export_processed_crashes(
                spark, inputs(reports=rows), out_dir=store.root, **options
            ),
            "uuid",
        )

    rows = [report(1), report(2), report(3, march_datetime(13))]
    assert len(export(rows)) == 3
    assert export(rows, crash_ids=[crash_id(2)]) == [crash_id(2)]
    assert export([], day=date(2024, 3, 13)) == [crash_id(1), crash_id(2)]


def test_module_lists_are_sorted_and_blank_fields_counted(spark, inputs, store):
    dump = stack(modules=["b.dll", "a.dll", "b.dll", "", ""])
    exports.publish_module_list(
        spark,
        inputs(reports=[report(1, dump=dump, os_name="ø" * 200)]),
        out_dir=store.root,
    )
    exports.publish_module_list(
        spark,
        inputs(reports=[report(1, dump=dump)]),
        out_dir=store.root,
        day=date(2024, 3, 12),
    )
    assert read_part_file_lines(store, "module_lists/*/product=Quillon/*") == [
        ["a.dll,a.dll.pdb,ID5", "b.dll,b.dll.pdb,ID5"]
    ]
    assert store.counts("publish_module_list") == {"blank field": 2}


def test_top_crashers_export_writes_one_csv_per_version_sorted_by_rank(
    spark, small_dir, store
):
    exports.export_top_crashers(spark, small_dir, out_dir=store.root, size=1)
    top_crashers_df = exports.export_top_crashers(spark, small_dir, out_dir=store.root)
    files = read_part_file_lines(store, "top_crashers/*")
    assert len(files) == len(set(values(top_crashers_df, "product_version_id")))
    for lines in files:
        assert [
            int(record["current_rank"]) for record in csv.DictReader(lines)
        ] == list(range(len(lines) - 1))


def test_crash_rates_are_exported_in_three_layouts(spark, inputs, store):
    rows = [
        report(1, march_datetime(13)),
        report(2, os_name="Linux"),
        report(3, version="10.0"),
    ]
    data_dir = inputs(
        reports=rows, product_versions=[version(1), version(2, name="10.0")]
    )

    def export_and_read(layout, *columns):
        exports.export_crash_rates(spark, data_dir, out_dir=store.root, layout=layout)
        records = read_csv_records(store, f"crash_rates/{layout}/product=Quillon")
        return [
            (record["report_date"][-2:], *map(record.get, columns))
            for record in records
        ]

    assert export_and_read("rows", "version_string") == [
        ("12", "11.0"),
        ("12", "10.0"),
        ("13", "11.0"),
    ]
    assert export_and_read(
        "by_version", "10.0 (feed)_crash_count", "11.0 (feed)_crash_count"
    ) == [
        ("12", "1", "1"),
        ("13", "", "1"),
    ]
    assert export_and_read("by_os", "Win_crash_count", "Lin_crash_count") == [
        ("12", "", "1"),
        ("12", "1", ""),
        ("13", "1", ""),
    ]


def test_statistics_are_written_as_text_and_skipped_crashes_counted(
    spark, inputs, store
):
    raw_crashes = [
        submission(1, crash_id(1), CrashTime="1710000000"),
        submission(2, crash_id(2), CrashTime="soon"),
    ]
    data_dir = inputs(raw_crashes=raw_crashes)
    expected_skip_counts = {
        "submission_stats": {"no crash time": 1},
        "dump_size_trends": {"no crash time": 1, "no processed payload": 1},
    }
    for job_name, counts in expected_skip_counts.items():
        result_df = getattr(operations, job_name)(spark, data_dir, out_dir=store.root)
        assert_same_rows(
            read_delimited(spark, store.folder(job_name), result_df.schema), result_df
        )
        assert store.counts(job_name) == counts


def test_correlation_reports_are_sorted_and_round_trip(spark, inputs, store):
    def make_report(number, signature, modules, cores, addons):
        columns = {
            "version": "9.1+",
            "signature": signature,
            "dump": stack(modules=modules, cores=cores),
            "addons": addons,
        }
        return report(number, march_datetime(31, 12), **columns)

    addons = [{"addon_id": "a@x", "addon_version": "2"}]
    rows = [
        make_report(n, "a | b", ["z.dll", "a.dll"] if n < 5 else ["z.dll"], 8, addons)
        for n in range(10)
    ]
    rows += [make_report(n, "other", [], 2, None) for n in range(10, 40)]
    lookups = [
        {
            "kind": "addon_site",
            "entry": "a@x",
            "title": "Toolbar",
            "url": "http://x.example",
        }
    ]
    correlations.publish_correlation_reports(
        spark, inputs(reports=[report(1, march_datetime(31, 1))]), out_dir=store.root
    )
    correlations.publish_correlation_reports(
        spark, inputs(reports=rows, lookups=lookups), out_dir=store.root
    )

    def read_report_lines(name):
        (lines,) = read_part_file_lines(
            store,
            f"correlation_reports/report_date=2024-04-01/product=Quillon/*/report={name}",
        )
        return [line for line in lines if line]

    headings = [
        "Windows NT",
        "  other|FAULT (30 crashes)",
        "  a | b|FAULT (10 crashes)",
    ]
    full_share = "100% (10/10) vs.  25% (10/40)"
    half_share = " 50% (5/10) vs.  13% (5/40)"
    toolbar_line = f"    {full_share} a@x (Toolbar, http://x.example)"
    assert [read_report_lines(name) for name in ALL_REPORTS] == [
        [*headings, f"    {full_share} z.dll", f"    {half_share} a.dll"],
        [
            *headings,
            f"    {full_share} z.dll",
            f"        {full_share} 1.0",
            f"    {half_share} a.dll",
            f"        {half_share} 1.0",
        ],
        [*headings, toolbar_line],
        [*headings, toolbar_line, f"        {full_share} 2"],
        [
            *headings[:2],
            "    100% (30/30) vs.  75% (30/40) x86 with 2 cores",
            "      0% (0/30) vs.  25% (10/40) x86 with 8 cores",
            headings[2],
            "      0% (0/10) vs.  75% (30/40) x86 with 2 cores",
            f"    {full_share} x86 with 8 cores",
        ],
    ]
    loaded_df = correlations.load_correlation_reports(
        spark, store.folder("correlation_reports")
    )
    assert values(loaded_df.drop("file")) == [
        (
            "Quillon",
            "9.1+",
            "Windows NT",
            "a | b",
            "FAULT",
            "a.dll",
            5,
            10,
            5,
            40,
            50,
            13,
        ),
        (
            "Quillon",
            "9.1+",
            "Windows NT",
            "a | b",
            "FAULT",
            "z.dll",
            10,
            10,
            10,
            40,
            100,
            25,
        ),
    ]


def test_headings_are_forward_filled_across_input_splits_but_not_across_files(
    spark, tmp_path
):
    module_lines = "".join(
        f"     50% (5/10) vs.  13% (5/40) m{number}\n" for number in range(40)
    )
    text = f"Linux\n  (no signature) (10 crashes)\n{module_lines}\nMac OS X\n\n  f|R (10 crashes)\n{module_lines}"
    (tmp_path / "20240401_Quillon_1.0-x-interesting-modules.txt").write_text(text)
    (tmp_path / "20240401_Pipwren_2+-interesting-modules.txt.gz").write_bytes(
        gzip.compress((module_lines + text).encode())
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        loaded_df = correlations.load_correlation_reports(spark, str(tmp_path))
        counts = values(
            loaded_df.groupBy(
                "product", "version", "os_name", "signature", "reason"
            ).count()
        )
    groups = [("Linux", "(no signature)", None, 40), ("Mac OS X", "f", "R", 40)]
    assert counts == [
        (*product_version, *group)
        for product_version in (("Pipwren", "2+"), ("Quillon", "1.0-x"))
        for group in groups
    ]


def test_missing_symbols_use_first_module_per_name_and_are_sorted_by_priority(
    spark, inputs, store
):
    header = "Crash|F|0|1\nModule|a|1|a.pdb|A1\nModule|a|1|a.pdb|A2\nModule|z|1|z.pdb|Z\nModule|bare|1||\n\n"
    rows = [
        report(
            1,
            march_datetime(9),
            dump=header
            + "0|0|a||||\n1|0|z||||\n1|1|z||||\n1|2|bare||||\n1|3|unlisted||||",
        ),
        report(
            2,
            march_datetime(8),
            dump=header + "1|0|a|named|||\n1|1|z||||",
            signature=None,
        ),
    ]
    exports.find_missing_symbols(
        spark, inputs(reports=[report(3, dump=stack(""))]), out_dir=store.root
    )
    assert values(
        exports.find_missing_symbols(spark, inputs(reports=rows), out_dir=store.root)
    ) == [
        ("a", "a.pdb", "A1", 2, 1, 1, 1, march_datetime(9), 0, True),
        ("bare", None, None, 1, 1, 1, 1, march_datetime(9), 0, False),
        ("z", "z.pdb", "Z", 3, 3, 2, 1, march_datetime(8), 1, True),
    ]
    assert sum(read_part_file_lines(store, "missing_symbols"), []) == [
        "z,z.pdb,Z",
        "a,a.pdb,A1",
    ]


def test_crash_details_are_nested_and_upserted_when_report_date_changes(
    spark, inputs, store
):
    addons = [
        {"addon_id": addon_id, "addon_version": addon_version}
        for addon_id, addon_version in (("x", "1"), ("y", "1"), ("x", "2"))
    ]
    dump = stack("draw") + "\n2|0|m|f|hg:host/r:f.c:ab|7|\n0|1|m|main|||"
    lookups = [
        {"kind": "addon_site", "entry": "x", "title": "Bar", "entry_version": "2"},
        {"kind": "addon_local", "entry": "y", "title": "Own", "entry_version": "9"},
        {"kind": "source_link", "entry": "hg:host", "url": "{file}#{line}"},
    ]
    rows = [
        report(1, dump=dump, addons=addons, hangid="h"),
        report(2, hangid="h"),
        report(3, hangid="alone"),
    ]
    exports.publish_crash_details(
        spark,
        inputs(reports=[report(1, march_datetime(5)), *rows[1:]]),
        out_dir=store.root,
    )
    data_dir = inputs(reports=rows, lookups=lookups)
    summary_df = exports.publish_crash_details(
        spark, data_dir, out_dir=store.root, crash_ids=[crash_id(1)]
    )
    assert values(summary_df) == [
        (1, crash_id(1), 1, 2, 2, ["x"], [], True, crash_id(2))
    ]
    paired, _, unpaired = sorted(store[tables.CRASH_DETAILS].read().collect())
    assert not {"url", "email", "user_id"} & set(paired.asDict())
    assert [
        [frame.source_link or frame.function_name for frame in thread.frames]
        for thread in paired.threads
    ] == [["draw", "main"], ["f.c#7"]]
    assert [addon.name for addon in paired.addons] == ["Bar", "Own", "Bar"]
    assert (paired.hang_note, unpaired.hang_note) == (None, NO_PARTNER_NOTE)


def test_dashboards_are_built_from_stored_facts_and_remove_stale_products(
    spark, inputs, store
):
    def publish(catalog, **options):
        options |= {
            "facts_dir": store.root,
            "out_dir": store.root,
            "end": date(2024, 3, 13),
            "length": 3,
        }
        return exports.publish_product_dashboards(
            spark, inputs(product_versions=catalog), **options
        )

    catalog = [version(1), version(2, product_name="Pipwren")]
    data_dir = inputs(
        reports=[report(1), report(2), report(3, march_datetime(13), signature="b")],
        product_versions=catalog,
    )
    for spec in tables.DAILY_FACTS:
        store[spec].replace(getattr(facts, spec.name)(spark, data_dir))
    publish(catalog)
    assert values(
        publish(catalog[:1]),
        "report_date",
        "total_rate",
        "top_signatures",
        "top_counts",
    ) == [
        (date(2024, 3, 11), None, ["draw()", "b"], [0, 0]),
        (date(2024, 3, 12), 0, ["draw()", "b"], [2, 0]),
        (date(2024, 3, 13), 0, ["draw()", "b"], [0, 1]),
    ]
    assert values(publish(catalog, product="Quillon", signature="b"), "top_counts") == [
        [0],
        [0],
        [1],
    ]
    ((document,),) = read_part_file_lines(store, "dashboards/*")
    (version_entry,) = json.loads(document)["versions"]
    assert [
        point["day_count"] for point in version_entry["top_crashers"][0]["history"]
    ] == [0, 2, 0]
    assert [
        record["signature"] for record in read_csv_records(store, "top_crashers/*")
    ] == ["draw()", "b"]
    assert [
        record["crash_count"]
        for record in read_csv_records(store, "crash_rates/rows/*")
    ] == ["2", "1"]
    with pytest.raises(ValueError, match="no product"):
        publish(catalog, product="Quilon")
