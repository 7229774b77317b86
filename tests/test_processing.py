import gzip
import json
from datetime import date
from pathlib import Path

from crashlens.functions.signatures import SignatureRules
from crashlens.operators.processing import REPLACEMENT_NOTE
from crashlens.queries import maintenance, processing
from crashlens.sources import tables
from crashlens.sources.inputs import InputTables
from tests.comparison import assert_same_rows
from tests.rows import crash_id, march_datetime, report, stack, submission, values

A, B, C, D = (crash_id(i) for i in (1, 2, 3, 4))


def walked(uuid, stack_text, exit_code=0):
    return {"uuid": uuid, "exit_code": exit_code, "stack_text": stack_text}


def test_processing_upserts_reports_and_exports_them_without_pii_fields(
    spark, inputs, store
):
    fields = {
        "Email": "a@b.example",
        "Add-ons": "x:1,y:2",
        "ProcessType": "plugin",
        "PluginName": "Player",
    }
    input_dir = inputs(
        reports=[
            report(1, march_datetime(5), uuid=A, success=False),
            report(7, march_datetime(6)),
        ],
        raw_crashes=[
            submission(1, A),
            submission(2, B, **fields),
            submission(3, C, Version=""),
            submission(4, D),
        ],
        stack_dumps=[
            walked(A, stack("fixed")),
            walked(B, stack(*(f"f{depth}" for depth in range(500)))),
        ],
    )
    result_df = processing.process_crashes(spark, input_dir, out_dir=store.root)
    assert values(
        result_df, "uuid", "signature", "success", "addon_count", "replaces_report"
    ) == [
        (A, "fixed", True, 0, True),
        (B, "f0", True, 2, False),
        (D, None, False, 0, False),
    ]
    assert [
        REPLACEMENT_NOTE in notes
        for _, notes in values(result_df, "uuid", "processor_notes")
    ] == [True, False, False]

    processing.process_crashes(spark, input_dir, out_dir=store.root)
    assert values(
        InputTables(spark, store.root).reports,
        "report_id",
        "uuid",
        "report_date",
        "plugin_name",
    ) == [
        (1, A, date(2024, 3, 12), None),
        (7, crash_id(7, 6), date(2024, 3, 6), None),
        (8, B, date(2024, 3, 12), "Player"),
        (9, D, date(2024, 3, 12), None),
    ]
    assert values(store[tables.REPORT_FRAMES].read(), "frame_names") == [
        [],
        [f"f{n}" for n in range(10)],
        ["fixed"],
    ]
    assert values(store[tables.QUARANTINE].read(), "receipt_id", "problem") == [
        (3, "no version")
    ]
    files = Path(store.folder("processed_documents")).glob("*/*.json.gz")
    documents = {
        row["uuid"]: row
        for file in files
        for row in map(json.loads, gzip.decompress(file.read_bytes()).splitlines())
    }
    assert set(documents) == {A, B, D}
    assert not {"url", "email", "user_id"} & set(documents[B])
    assert documents[B]["dump"].count("\n0|") == 111


def test_reprocessing_resumes_from_checkpoint(spark, inputs, store):
    failure_fields = {"success": False, "signature": None}
    input_dir = inputs(
        reports=[
            report(report_id, march_datetime(12, hour), **failure_fields)
            for report_id, hour in ((1, 1), (2, 2), (3, 3), (4, 4))
        ],
        raw_crashes=[submission(i, crash_id(i)) for i in (1, 2, 4)],
        stack_dumps=[walked(uuid, stack("fixed")) for uuid in (A, B, D)],
    )

    def run_reprocessing(as_of):
        result_df = processing.reprocess_failed_reports(
            spark,
            input_dir,
            out_dir=store.root,
            since=march_datetime(12, 1),
            as_of=as_of,
        )
        return [outcome for _, outcome in values(result_df, "uuid", "outcome")]

    assert run_reprocessing(march_datetime(12, 4, 30)) == [
        "untouched",
        "replaced",
        "no_source",
        "untouched",
    ]
    assert store.progress("reprocess") == march_datetime(12, 3)
    assert run_reprocessing(march_datetime(13)) == [
        "untouched",
        "untouched",
        "untouched",
        "replaced",
    ]
    assert values(store[tables.REPORTS].read(), "report_id", "signature") == [
        (1, None),
        (2, "fixed"),
        (3, None),
        (4, "fixed"),
    ]


def test_signature_regeneration_updates_only_signature_and_is_idempotent(
    spark, inputs, store
):
    input_dir = inputs(
        reports=[report(1, dump=stack("draw()", "main")), report(2, march_datetime(13))]
    )
    options = {"out_dir": store.root, "rules": SignatureRules(prefix=["draw"])}
    changes_df = processing.resign_stored_reports(spark, input_dir, **options)
    assert values(changes_df) == [
        ("draw()", "draw() | main", 1, march_datetime(12, 10, 5))
    ]
    assert processing.resign_stored_reports(spark, input_dir, **options).isEmpty()
    stored_df = store[tables.REPORTS].read()
    assert_same_rows(
        stored_df.drop("signature", "report_date"),
        InputTables(spark, input_dir).reports.drop("signature"),
    )


def test_attribute_backfill_is_idempotent(spark, inputs, store):
    input_dir = inputs(
        reports=[report(1), report(2, plugin_filename=""), report(3)],
        raw_crashes=[submission(1, A, ReleaseChannel=""), submission(3, C)],
    )
    expected_rows = [(A, "", None), (B, "release", "plugin"), (C, "release", None)]
    for changed_flags in ([True, True, False], [False, False, False]):
        result_df = maintenance.backfill_report_attributes(
            spark, input_dir, out_dir=store.root
        )
        assert values(result_df) == [
            (*row, changed)
            for row, changed in zip(expected_rows, changed_flags, strict=True)
        ]


def test_plugin_ids_are_stable_across_runs(spark, inputs, store):
    def extract_plugin_ids(*names):
        raw_rows = [
            submission(n, crash_id(n), ProcessType="plugin", PluginName=name)
            for n, name in enumerate(names)
        ]
        plugins_df = processing.extract_plugins(
            spark, inputs(raw_crashes=raw_rows), out_dir=store.root
        )
        return dict(values(plugins_df, "plugin_name", "plugin_id"))

    assert extract_plugin_ids("b", "b") == {"b": 1}
    assert extract_plugin_ids("a", "b", "B") == {"b": 1, "B": 2, "a": 3}


def test_addon_entries_without_colon_are_recorded_in_notes_table(spark, inputs, store):
    input_dir = inputs(raw_crashes=[submission(1, A, **{"Add-ons": "a:1,junk,b:2:3"})])
    assert values(processing.extract_addons(spark, input_dir, out_dir=store.root)) == [
        (A, 0, "a", "1"),
        (A, 2, "b", "2"),
    ]
    assert values(store[tables.ADDON_NOTES].read(), "uuid", "addon_index") == [(A, 1)]
