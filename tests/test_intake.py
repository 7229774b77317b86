import gzip
import json
import math
import zlib
from collections import Counter
from datetime import date, datetime

import pyarrow.parquet
import pytest
from pyspark.sql import functions as F

from crashlens.operators.sampling import SamplingPolicy, SamplingRule
from crashlens.queries import intake, processing
from crashlens.sources import tables, trees
from crashlens.sources.files import read_raw_crash_files
from crashlens.sources.inputs import InputTables, table_path
from tests.faults import unreadable
from tests.rows import crash_id, march_datetime, report, submission, values

A, B, C = (crash_id(i) for i in (1, 2, 3))
MALFORMED_SUBMISSION = submission(90, C) | {"meta_json": '{"cut off'}


def test_collect_assigns_ids_applies_sampling_and_quarantines_malformed_submissions(
    spark, inputs, store
):
    policy = SamplingPolicy(
        rules=[
            SamplingRule(100, "Vendor", test=lambda vendor: F.length(vendor) > 3),
            SamplingRule(0, "ProductName", one_of=["Quillon"]),
            SamplingRule(100),
        ],
        discard_from={"Quillon": "10.0"},
    )
    raw_rows = [
        *[submission(1, f"bp-{A}", Vendor="long")] * 2,
        submission(2, None, Version="9.5"),
        submission(3, B, Vendor="no"),
        submission(4, "junk", ProductName="Other"),
        *[MALFORMED_SUBMISSION] * 2,
    ]
    input_dir = inputs(raw_crashes=raw_rows)
    for _ in range(2):
        intake.collect_submissions(spark, input_dir, out_dir=store.root, policy=policy)
    assert values(
        store[tables.SUBMISSIONS].read(), "receipt_id", "is_new", "decision", "dump"
    ) == [
        (1, False, "ACCEPT", b"DUMP"),
        (2, True, "DEFER", b"DUMP"),
        (3, False, "DISCARD", None),
        (4, True, "ACCEPT", b"DUMP"),
    ]
    assert values(store[tables.QUARANTINE].read(), "receipt_id") == [90]
    assert store.counts("collect_submissions") == {"unreadable form": 1}


def test_sampling_matches_configured_rate_and_depends_on_seed(spark, inputs):
    num_rows = 4000
    input_dir = inputs(
        raw_crashes=[submission(i, crash_id(i)) for i in range(num_rows)]
    )

    def get_accepted_ids(seed):
        decisions_df = intake.collect_submissions(
            spark, input_dir, policy=SamplingPolicy([SamplingRule(10)], seed)
        )
        return set(values(decisions_df.where("decision = 'ACCEPT'"), "crash_id"))

    first_sample = get_accepted_ids(0)
    second_sample = get_accepted_ids(1)
    assert all(
        abs(len(sample) - num_rows / 10) < 1.5 * math.sqrt(num_rows)
        for sample in (first_sample, second_sample)
    )
    assert len(first_sample & second_sample) < len(first_sample) / 4


def test_move_deduplicates_crashes_and_records_quarantine_reasons(spark, inputs, store):
    input_dir = inputs(
        raw_crashes=[
            submission(1, A, "fallback"),
            submission(2, A, dump=b"best"),
            submission(3, ""),
            MALFORMED_SUBMISSION,
        ]
    )
    for _ in range(2):
        intake.move_raw_crashes(spark, input_dir, out_dir=store.root)
    assert values(
        store[tables.MAIN_STORE].read(), "uuid", "dump", "submitted_date"
    ) == [(A, b"best", date(2024, 3, 12))]
    quarantine_reasons = values(
        store[tables.QUARANTINE].read(), "receipt_id", "problem"
    )
    assert quarantine_reasons == [(3, "invalid crash id"), (90, "unreadable form")]
    assert values(InputTables(spark, store.root).raw_crashes, "receipt_id") == [2]


def test_rejects_metadata_with_injected_end_sentinel(spark, inputs):
    # Synthetic payload that closes the JSON object early, then appends an end sentinel and trailing text.
    forged_submission = submission(1, A) | {
        "meta_json": '{"ProductName":"Q","Version":"1"},{"_end_of_text":""}] junk'
    }
    assert intake.move_raw_crashes(
        spark, inputs(raw_crashes=[forged_submission])
    ).isEmpty()


@pytest.fixture(params=["executors", "hadoop"])
def either_tree(request, monkeypatch):
    if request.param == "hadoop":
        monkeypatch.setattr(trees, "ARROW_SCHEMES", ())


def test_directory_read_bypasses_spark_file_index_and_does_not_shuffle_dumps(
    spark, tmp_path
):
    for i in range(60):
        nested_dir = tmp_path.joinpath(*f"{i:b}")
        nested_dir.mkdir(parents=True, exist_ok=True)
        for name in (f"{crash_id(i)}.json", f"{crash_id(i)}.dump", ".hidden.json"):
            (nested_dir / name).write_bytes(b"x" * i)
    raw_df = read_raw_crash_files(spark, str(tmp_path))
    assert values(raw_df, "uuid", "dump") == [
        (crash_id(i), b"x" * i) for i in range(60)
    ]
    assert all(file.endswith(".parquet") for file in raw_df.inputFiles())
    plan = raw_df._jdf.queryExecution().executedPlan().toString()
    assert plan.index("MapInArrow") < plan.index("Exchange")


@pytest.mark.usefixtures("either_tree")
def test_metadata_and_dump_files_are_paired_by_crash_id(spark, tmp_path):
    (tmp_path / "deep").mkdir()
    for name, content in {
        f"deep/{A}.json": b"{}",
        f"{A}.dump": b"12345",
        f"{B}.json": b"{}",
        f"{C}.dump": b"1",
    }.items():
        (tmp_path / name).write_bytes(content)
    moved_df = intake.move_raw_crashes(spark, "unused", files_dir=str(tmp_path))
    assert values(moved_df, "uuid", "submitted_at", "dump_bytes") == [
        (A, march_datetime(12), 5),
        (B, march_datetime(12), None),
    ]


def test_resubmitting_fallback_crashes_is_idempotent(spark, inputs, store):
    raw_rows = [
        submission(1, A, "orphan"),
        submission(2, A),
        submission(3, B, "fallback"),
        submission(4, B, "orphan"),
    ]
    input_dir = inputs(
        raw_crashes=[
            *raw_rows,
            submission(5, C, "inbox"),
            MALFORMED_SUBMISSION | {"store": "orphan"},
        ]
    )

    def run_resubmit():
        result_df = intake.resubmit_fallback_crashes(
            spark, input_dir, out_dir=store.root
        )
        return dict(values(result_df, "receipt_id", "outcome"))

    assert run_resubmit() == {1: "present", 3: "added", 4: "repeat", 90: "invalid"}
    assert run_resubmit() == {1: "present", 3: "present", 4: "present", 90: "invalid"}
    assert values(store[tables.MAIN_STORE].read(), "uuid", "receipt_id", "dump") == [
        (A, 2, b"DUMP"),
        (B, 3, b"DUMP"),
    ]
    assert values(store[tables.QUARANTINE].read(), "receipt_id") == [90]


def parse_archived_file_in_python(path, body):
    """Compute the expected row for an archived file using a pure Python reference implementation."""
    null_fields = (None,) * 8
    if not body:
        return path, "missing", *null_fields
    try:
        parsed = json.loads(
            (gzip.decompress(body) if path.endswith(".jsonz") else body).decode()
        )
    except (ValueError, OSError, EOFError, zlib.error):
        parsed = None
    if not isinstance(parsed, dict):
        return path, "malformed", *null_fields
    try:
        processed_date = datetime.strptime(
            parsed.get("date_processed")[:19], "%Y-%m-%d %H:%M:%S"
        ).date()
    except (TypeError, ValueError):
        return path, "bad_date", *null_fields
    addons = parsed.get("addons")
    dump = parsed.get("dump")
    return (
        path,
        "ok",
        parsed.get("uuid"),
        processed_date,
        *map(parsed.get, ("product", "version", "signature", "os_name")),
        len(addons) if isinstance(addons, list) else 0,
        (
            sum(line.startswith("Module|") for line in dump.split("\n"))
            if isinstance(dump, str)
            else 0
        ),
    )


def document(**fields):
    return json.dumps(
        {"uuid": A, "date_processed": "2024-03-10 02:30:00.5"} | fields
    ).encode()


# Synthetic files, most of them deliberately malformed.
EDGE_CASE_FILES = {
    "other types.json": document(
        addons='["a"]', dump=["Module|"], uptime="soon", unknown={"a": 1}
    ),
    "odd lists.jsonz": gzip.compress(
        document(
            addons=[None, 1, ["id", "1"]], dump="Module|\r\n Module|\rModule|\nModule|"
        )
    ),
    "addon object.json": document(addons={"a": [1]}, product="after"),
    "cut.jsonz": gzip.compress(document())[:-3],
    "not packed.jsonz": document(),
    "two.json": document() * 2,
    "latin.json": document()[:-1] + b', "a": "\xe9"}',
    "hour.json": document(date_processed="2024-03-10 24:00:00"),
    "number.json": document(date_processed=20240310),
    "empty.json": b"",
}


def test_archive_load_matches_python_reference(spark, inputs, store, medium_dir):
    files = pyarrow.parquet.read_table(
        table_path(medium_dir, "processed_files")
    ).to_pylist()
    files += [
        {"file_path": path, "body": body}
        for path, body in (*EDGE_CASE_FILES.items(), ("null.jsonz", None))
    ]
    expected = sorted(parse_archived_file_in_python(*file.values()) for file in files)
    assert (
        values(
            intake.load_processed_archive(
                spark, inputs(processed_files=files), out_dir=store.root
            )
        )
        == expected
    )
    status_counts = Counter(row[1] for row in expected)
    assert store.counts("load_processed_archive") == status_counts
    assert store[tables.ARCHIVED_REPORTS].read().count() == status_counts["ok"]
    assert (
        store[tables.QUARANTINED_FILES].read().count()
        == len(files) - status_counts["ok"]
    )


@pytest.mark.usefixtures("either_tree")
def test_archive_loads_from_nested_directories(spark, tmp_path):
    (tmp_path / "day 1+%").mkdir()
    for name, body in {**EDGE_CASE_FILES, "README": b"not a document"}.items():
        (tmp_path / "day 1+%" / name).write_bytes(body)
    loaded_df = intake.load_processed_archive(spark, "unused", files_dir=str(tmp_path))
    assert values(loaded_df, "status") == sorted(
        parse_archived_file_in_python(*file)[1] for file in EDGE_CASE_FILES.items()
    )


def test_lookup_returns_only_requested_parts(spark, inputs):
    input_dir = inputs(
        reports=[report(1)],
        raw_crashes=[submission(1, B, "fallback"), submission(2, B, dump=b"best")],
    )
    result_df = intake.lookup_crashes(
        spark, input_dir, crash_ids=[A, B, B, C], parts=["dump", "processed"]
    )
    assert "meta_json" not in result_df.columns
    assert values(result_df, "uuid", "status", "dump", "report.reason") == [
        (A, "processed", None, "FAULT"),
        (B, "pending", b"best", None),
        (C, "missing", None, None),
    ]
    with pytest.raises(ValueError, match="unknown parts"):
        intake.lookup_crashes(spark, input_dir, parts=["everything"])


def test_store_lookup_prunes_unrelated_date_partitions(spark, inputs, store):
    input_dir = inputs(
        raw_crashes=[
            submission(1, A, submitted_timestamp="2024-03-20T00:00:00"),
            submission(2, B),
        ]
    )
    intake.move_raw_crashes(spark, input_dir, out_dir=store.root)
    processing.process_crashes(spark, input_dir, out_dir=store.root)
    with unreadable(
        *(
            f"{store[spec].path}/{spec.day}=2024-03-12"
            for spec in (tables.MAIN_STORE, tables.REPORTS)
        )
    ):
        result_df = intake.lookup_crashes(
            spark, store.root, crash_ids=[A, C], parts=["dump"]
        )
        assert values(result_df, "uuid", "status", "dump") == [
            (A, "processed", b"DUMP"),
            (C, "missing", None),
        ]


def test_duplicates_do_not_increase_sampling_probability(spark, inputs, store):
    duplicate_rows = [submission(1000 + i, crash_id(i % 200)) for i in range(2000)]
    input_dir = inputs(
        raw_crashes=duplicate_rows + [submission(i, crash_id(i)) for i in range(400)]
    )
    sampled_ids = values(
        intake.sample_raw_crashes(
            spark, input_dir, out_dir=store.root, size=100, seed=5
        ),
        "receipt_id",
    )
    assert len(set(sampled_ids)) == 100
    assert 35 <= sum(receipt_id < 200 for receipt_id in sampled_ids) <= 65
    assert (
        values(InputTables(spark, store.folder("sample")).raw_crashes, "dump")
        == [b"DUMP"] * 100
    )
