"""Processing of raw crashes and stack text into reports with signatures, end to end or as individual stages."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.signatures import SignatureRules
from crashlens.jobs import processing
from crashlens.jobs.intake import ingest_submissions
from crashlens.operators import forms, stacks
from crashlens.operators.submissions import form_field, get_deduplicated_crashes
from crashlens.plans.scratch import materialize
from crashlens.queries import defaults
from crashlens.sources import tables
from crashlens.sources.inputs import InputTables
from crashlens.sources.rules import flash_builds, load_signature_rules
from crashlens.sources.store import Store


def process_crashes(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    rules: SignatureRules | None = None,
    only_new: bool = False,
) -> DataFrame:
    """Process each stored crash into a report with a signature, and upsert it into the reports table.

    `rules` defaults to the signature rules in the lookups. With `only_new`, process only the submissions that no
    earlier run has completed, regardless of their age.
    """
    data = InputTables(spark, data_dir)
    store = Store(spark, out_dir)
    rules = (
        replace(rules, flash_builds=flash_builds(data.lookups))
        if rules
        else load_signature_rules(data.lookups)
    )
    processed = processing.process(
        store, data.raw_crashes, data.stack_dumps, rules, data.reports, only_new
    )
    return processed.select(
        "uuid",
        "date_processed",
        "product",
        "version",
        "build",
        "client_crash_date",
        "uptime",
        "hangid",
        "process_type",
        "os_name",
        "os_version",
        "cpu_name",
        "reason",
        "signature",
        "topmost_filenames",
        "truncated",
        "flash_version",
        "success",
        F.size("addons").alias("addon_count"),
        "replaces_report",
        "processor_notes",
    )


def reprocess_failed_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    selection: str = "success IS NOT TRUE",
    since: datetime = datetime(2024, 3, 6, tzinfo=UTC),
    as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """Reprocess reports matching a SQL predicate, resuming from the checkpoint, and return all reports with outcomes."""
    data = InputTables(spark, data_dir)
    store = Store(spark, out_dir)
    rules = load_signature_rules(data.lookups)
    outcomes = processing.reprocess(
        store,
        data.raw_crashes,
        data.stack_dumps,
        rules,
        data.reports,
        F.expr(selection),
        since,
        as_of,
    )
    reports = (
        store[tables.REPORTS]
        .read()
        .join(outcomes, "uuid", "left")
        .fillna({"outcome": "untouched"})
    )
    return reports.select(
        "uuid", "outcome", "signature", "os_name", "uptime", "success"
    )


def resign_stored_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    rules: SignatureRules | None = None,
) -> DataFrame:
    """Recompute stored signatures after a rule change, and count the changed reports by old and new signature."""
    data = InputTables(spark, data_dir)
    changed_reports = processing.recompute_signatures(
        Store(spark, out_dir), rules or load_signature_rules(data.lookups), data.reports
    )
    return changed_reports.groupBy("old_signature", "new_signature").agg(
        F.count("*").alias("report_count"),
        F.min("date_processed").alias("first_report"),
    )


def normalize_reports(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Parse submitted forms into typed, length-limited report columns; quarantine those without product or version."""
    crashes = ingest_submissions(
        Store(spark, out_dir), InputTables(spark, data_dir).raw_crashes
    )
    return forms.normalize_reports(crashes).drop("distributor_version")


def extract_addons(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Explode each crash's add-on list into ID and version rows, and record malformed entries in the notes table."""
    crashes = get_deduplicated_crashes(
        InputTables(spark, data_dir).raw_crashes, ["Add-ons"]
    )
    addons = materialize(forms.extract_addons(crashes))
    malformed_addons = addons.where("addon_id IS NULL").withColumn(
        "note", F.lit("no colon between id and version")
    )
    Store(spark, out_dir)[tables.ADDON_NOTES].append_new(malformed_addons)
    return addons.where("addon_id IS NOT NULL")


def extract_plugins(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Link each plugin crash to its plugin and version, adding unknown plugins to the plugins table."""
    plugin_crashes = forms.extract_plugins(
        get_deduplicated_crashes(InputTables(spark, data_dir).raw_crashes)
    )
    linked_crashes = processing.register_plugins(Store(spark, out_dir), plugin_crashes)
    return linked_crashes.select(
        "uuid", "plugin_id", "plugin_filename", "plugin_name", "plugin_version"
    )


def parse_stack_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the OS, CPU, crash reason and crashing thread from each stack dump."""
    return stacks.with_headers(InputTables(spark, data_dir).stack_dumps).drop(
        "exit_code", "stack_text"
    )


def extract_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every loaded module of each crash with its version, debug identifiers and address range."""
    return stacks.extract_modules(
        InputTables(spark, data_dir).stack_dumps.drop("exit_code")
    )


def extract_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the frames of all threads, with short function names and links to the source code."""
    data = InputTables(spark, data_dir)
    return stacks.extract_frames(data.stack_dumps.drop("exit_code"), data.lookups)


def name_crashing_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top frames of each crashing thread with the normalized names used to build signatures."""
    data = InputTables(spark, data_dir)
    return stacks.crashing_frames(
        data.stack_dumps.drop("exit_code"), load_signature_rules(data.lookups)
    )


def assign_signatures(
    spark: SparkSession, data_dir: str, *, rules: SignatureRules | None = None
) -> DataFrame:
    """Derive each stack dump's signature and topmost source file, identifying hangs by the form's `HangID` field."""
    data = InputTables(spark, data_dir)
    crashes = get_deduplicated_crashes(data.raw_crashes, ["HangID"])
    hangs = crashes.select("uuid", form_field("HangID").alias("hangid")).where(
        "hangid != ''"
    )
    return stacks.assign_signatures(
        data.stack_dumps, hangs, rules or load_signature_rules(data.lookups)
    )


def truncate_stacks(
    spark: SparkSession, data_dir: str, *, threshold: int = 100, tail: int = 10
) -> DataFrame:
    """Truncate oversized crashing-thread stacks to their first and last frames, leaving the rest of the text unchanged."""
    dumps_with_range = stacks.with_crashing_thread_range(
        InputTables(spark, data_dir).stack_dumps
    )
    truncated_dumps = stacks.with_short_text(
        dumps_with_range, threshold=threshold, tail=tail
    )
    return truncated_dumps.select(
        "uuid", "run_length", "truncated", "kept_frames", "short_text"
    )


def detect_flash_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the Flash plugin version loaded in each crash."""
    data = InputTables(spark, data_dir)
    dumps_with_flash_version = stacks.with_flash_version(
        data.stack_dumps, load_signature_rules(data.lookups)
    )
    return dumps_with_flash_version.select("uuid", "flash_version")
