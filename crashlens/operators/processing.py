"""Transform stored crashes and their stack text into reports with signatures, using one join and one projection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.signatures import SignatureRules
from crashlens.functions.text import empty_to_null
from crashlens.operators import forms, stacks
from crashlens.operators.reports import with_report_date
from crashlens.plans.running import with_next_ids
from crashlens.plans.scratch import materialize

MAX_STORED_FRAMES = 10
REPLACEMENT_NOTE = "replaces an earlier report"

_STACK_DEPENDENT_COLUMNS = (
    "signature",
    "topmost_filenames",
    "truncated",
    "flash_version",
)


def _processor_notes() -> Column:
    has_stack_dump = F.isnotnull("walked")
    warnings = {
        "no usable crash time": forms.parse_crash_time_seconds().isNull(),
        "add-on entries without a version were skipped": F.exists(
            forms.parse_addon_entries(), F.isnull
        ),
        "no stack walker output": ~has_stack_dump,
        "stack walker failed": has_stack_dump & ~F.col("exit_code").eqNullSafe(0),
        "unreadable header lines": F.col("short_lines") > 0,
        "no crashing thread": has_stack_dump & F.isnull("crashing_thread"),
        "long stack shortened": F.col("run_length") > F.col("kept_frames"),
    }
    return F.concat_ws(
        "; ", *(F.when(condition, warning) for warning, condition in warnings.items())
    )


def process_crashes(
    crashes: DataFrame, stack_dumps: DataFrame, rules: SignatureRules
) -> DataFrame:
    """Build a full report for each stored crash that has a product and version.

    `dump` is replaced with the truncated stack text, and `frame_names` holds the crashing thread's top frames. A crash
    without stack walker output still produces a report, with `success` set to false and a null signature.
    """
    valid_crashes = crashes.where(forms.rejection_reason().isNull()).drop(
        "dump", "meta_json"
    )
    crashes_with_stacks = valid_crashes.join(
        stack_dumps.withColumn("walked", F.lit(True)), "uuid", "left"
    )
    enriched_crashes = (
        stacks.with_crashing_thread_range(crashes_with_stacks)
        .withColumns({**forms.report_columns(), **forms.plugin_columns()})
        .transform(stacks.with_signature, F.col("hangid"), rules)
        .transform(stacks.with_short_text)
        .transform(stacks.with_flash_version, rules)
    )
    reports = enriched_crashes.withColumns(
        {
            **{
                name: F.when(F.col("walked"), F.col(name))
                for name in _STACK_DEPENDENT_COLUMNS
            },
            "success": F.col("exit_code").eqNullSafe(0),
            "processor_notes": _processor_notes(),
            "addons": F.array_compact(forms.parse_addon_entries()),
            "frame_names": F.slice("frame_names", 1, MAX_STORED_FRAMES),
            "dump": F.col("short_text"),
            "user_id": F.lit(""),
            "started_datetime": F.current_timestamp(),
            "completed_datetime": F.current_timestamp(),
        }
    )
    return with_report_date(
        reports.drop(
            "form", "walked", "stack_text", "short_text", "frame_lines", "dump_bytes"
        )
    )


def assign_report_ids(
    uuids: DataFrame, existing_ids: DataFrame, used_ids: DataFrame
) -> DataFrame:
    """Return a `report_id` and `replaces_report` flag for each `uuid`.

    A `uuid` found in `existing_ids` reuses its values; any other gets a new id greater than all `used_ids`.
    """
    aggregations = [
        F.min("report_id").alias("report_id"),
        F.bool_and("replaces_report").alias("replaces_report"),
    ]
    reused_ids = materialize(
        uuids.join(existing_ids, "uuid").groupBy("uuid").agg(*aggregations)
    )
    new_ids = with_next_ids(
        uuids.join(reused_ids, "uuid", "left_anti"), used_ids, "report_id", ["uuid"]
    )
    return reused_ids.union(new_ids.selectExpr("uuid", "report_id", "false"))


def with_report_ids(reports: DataFrame, report_ids: DataFrame) -> DataFrame:
    """Join the output of `assign_report_ids` and append a note to each report that replaces a stored one."""
    notes = F.concat_ws(
        "; ",
        empty_to_null("processor_notes"),
        F.when(F.col("replaces_report"), REPLACEMENT_NOTE),
    )
    return reports.join(report_ids, "uuid").withColumn("processor_notes", notes)


def compute_attribute_corrections(reports: DataFrame, crashes: DataFrame) -> DataFrame:
    """Return corrected `release_channel` and `process_type` for reports inconsistent with their form or plugin data."""
    channels = crashes.selectExpr("uuid", "form.ReleaseChannel AS stated_channel")
    corrections = {
        "release_channel": F.coalesce("stated_channel", "release_channel"),
        "process_type": F.coalesce(
            "process_type", F.when(F.isnotnull("plugin_filename"), "plugin")
        ),
    }
    needs_correction = F.array(*corrections.values()) != F.array(*corrections)
    reports_to_correct = (
        with_report_date(reports).join(channels, "uuid", "left").where(needs_correction)
    )
    return reports_to_correct.withColumns(corrections).select(
        "uuid", "report_date", *corrections
    )
