"""Format correlations as text reports and parse those reports back into rows.

    Windows NT
      Relayout()|FAULT_BAD_WRITE (14 crashes)
        100% (14/14) vs.  30% (15/50) overlay.dll
             50% (7/14) vs.  14% (7/50) 2.1

The last line appears only in the "-with-versions" reports. Each report covers one product version.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.ratios import rounded_percent
from crashlens.functions.text import has_content
from crashlens.operators import correlations
from crashlens.operators.correlations import (
    GROUP_KEY,
    MIN_CRASHES,
    POPULATION_KEY,
    SHARE_COLUMNS,
)
from crashlens.plans.projection import union_all
from crashlens.plans.running import SLICE_COLUMN, with_row_numbers, with_running_maxima

MODULE_REPORT = "interesting-modules"
ADDON_REPORT = "interesting-addons"
CPU_REPORT = "core-counts"
WITH_VERSIONS_SUFFIX = "-with-versions"
ALL_REPORTS = (
    MODULE_REPORT,
    MODULE_REPORT + WITH_VERSIONS_SUFFIX,
    ADDON_REPORT,
    ADDON_REPORT + WITH_VERSIONS_SUFFIX,
    CPU_REPORT,
)
FILE_KEY = ["product", "version", "report"]
# Sort key for report lines. Headings have nulls in the trailing columns, so they sort before their detail lines.
LINE_ORDER = [
    "os_name",
    "group_order",
    "crash_group",
    "item_order",
    "item",
    "item_version",
]

_GROUP_LINE = r"(?s)\A  (.*) \([0-9]+ crashes\)\z"
_SHARE_PATTERN = r"([ 0-9]{3})% \(([0-9]+)/([0-9]+)\)"
_ITEM_LINE = rf"(?s)\A    {_SHARE_PATTERN} vs\. {_SHARE_PATTERN} (.*)\z"
_VERSION_LINE = rf"\A {{8}}{_SHARE_PATTERN} vs\. "
_ITEM_LINE_FIELDS = {
    "group_percent": "int",
    "group_with": "bigint",
    "group_total": "bigint",
    "os_percent": "int",
    "os_with": "bigint",
    "os_total": "bigint",
    "item": "string",
}


def _union_and_strip_newlines(*dfs: DataFrame) -> DataFrame:
    return union_all(*dfs).withColumn(
        "line_text", F.translate("line_text", "\r\n", "  ")
    )


def _format_headings(
    counts: DataFrame, report_names: Sequence[str], min_crashes: int = MIN_CRASHES
) -> DataFrame:
    populations = (
        counts.where(F.expr("kind = 'crash'") & has_content(F.col("os_name")))
        .select(*POPULATION_KEY)
        .distinct()
    )
    group_headings = correlations.filter_large_groups(counts, min_crashes).selectExpr(
        *GROUP_KEY,
        "-group_total AS group_order",
        "format_string('  %s (%d crashes)', crash_group, group_total) AS line_text",
    )
    lines = union_all(
        populations.withColumn("line_text", F.col("os_name")), group_headings
    )
    return lines.withColumn("report", F.explode(F.lit(list(report_names))))


def _format_share_lines(
    shares: DataFrame,
    report_name: Column,
    label: Column,
    item_order: Column,
    indent: int = 4,
) -> DataFrame:
    text = F.format_string(
        " " * indent + "%3d%% (%d/%d) vs. %3d%% (%d/%d) %s",
        rounded_percent("group_with", "group_total"),
        "group_with",
        "group_total",
        rounded_percent("os_with", "os_total"),
        "os_with",
        "os_total",
        label,
    )
    version = (
        F.col("item_version")
        if "item_version" in shares.columns
        else F.lit(None).cast("string")
    )
    columns = {
        "group_order": -F.col("group_total"),
        "item_order": item_order,
        "item_version": version,
        "line_text": text,
    }
    return shares.withColumns(columns).select(
        *GROUP_KEY, "item", *columns, report_name.alias("report")
    )


def format_module_report_lines(counts: DataFrame) -> DataFrame:
    """Format the module report lines for each product version, with the `FILE_KEY` and `LINE_ORDER` columns."""
    modules = correlations.find_suspect_items(counts).where("kind = 'module'")
    detail_lines = _format_share_lines(
        modules, F.lit(MODULE_REPORT), F.col("item"), -correlations.gap_fraction()[0]
    )
    return _union_and_strip_newlines(
        _format_headings(counts, [MODULE_REPORT]), detail_lines
    )


def format_all_report_lines(
    counts: DataFrame,
    suspects: DataFrame,
    lookups: DataFrame,
    min_crashes: int = MIN_CRASHES,
) -> DataFrame:
    """Format the lines of all five reports for each product version, given the output of `find_suspect_items`."""
    report_name = F.when(F.col("kind") == "module", MODULE_REPORT).otherwise(
        ADDON_REPORT
    )
    versions_report_name = F.concat(report_name, F.lit(WITH_VERSIONS_SUFFIX))

    def format_label(name_col: str, *note_cols: str) -> Column:
        return F.concat_ws(
            " ",
            name_col,
            F.nullif(
                F.format_string("(%s)", F.concat_ws(", ", *note_cols)), F.lit("()")
            ),
        )

    with_item_order = suspects.withColumn("item_order", -correlations.gap_fraction()[0])
    join_key = [*GROUP_KEY, "kind", "item"]
    versions = correlations.compute_version_breakdown(counts, suspects, lookups).join(
        with_item_order.select(*join_key, "item_order"), join_key
    )
    return _union_and_strip_newlines(
        _format_headings(counts, ALL_REPORTS, min_crashes),
        _format_share_lines(
            correlations.with_addon_details(with_item_order, lookups),
            F.explode(F.array(report_name, versions_report_name)),
            format_label("item", "addon_name", "addon_url"),
            F.col("item_order"),
        ),
        _format_share_lines(
            versions,
            versions_report_name,
            format_label("item_version", "description"),
            F.col("item_order"),
            indent=8,
        ),
        _format_share_lines(
            correlations.compute_cpu_shares(counts, min_crashes),
            F.lit(CPU_REPORT),
            F.col("item"),
            F.lit(0),
        ),
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    return with_row_numbers(lines, FILE_KEY, LINE_ORDER, "line_no")


def parse_report_lines(lines: DataFrame) -> DataFrame:
    """Parse each item line into a row, forward-filling the preceding OS and group headings within its file.

    `lines` must have `line_text`, `file`, `block` (the file block the line was read from) and `place` (its position
    in that block). Other columns are passed through. Blocks are parsed independently, so a large file is not
    processed by a single task.
    """
    text = F.col("line_text")
    is_item = text.rlike(_ITEM_LINE)
    is_group = text.rlike(_GROUP_LINE) & ~text.rlike(_ITEM_LINE)
    relevant_lines = lines.where(
        has_content(text) & ~text.rlike(_VERSION_LINE)
    ).withColumn(SLICE_COLUMN, F.col("block"))
    with_headings = with_running_maxima(
        relevant_lines,
        ["file"],
        ["place"],
        os_line=F.when(~is_item & ~is_group, F.struct("block", "place", text)),
        group_line=F.when(is_group, F.struct("block", "place", text)),
    )
    crash_group = F.regexp_extract("group_line.line_text", _GROUP_LINE, 1)
    signature, reason = correlations.split_crash_group(crash_group)
    columns = {
        "os_name": F.col("os_line.line_text"),
        "signature": F.coalesce(signature, crash_group),
        "reason": reason,
        **{
            name: F.regexp_extract(text, _ITEM_LINE, group_index).try_cast(data_type)
            for group_index, (name, data_type) in enumerate(
                _ITEM_LINE_FIELDS.items(), 1
            )
        },
    }
    passthrough_columns = [
        name for name in lines.columns if name not in ("line_text", "block", "place")
    ]
    parsed = with_headings.where(is_item & F.isnotnull("group_line")).withColumns(
        columns
    )
    return parsed.select(
        *passthrough_columns,
        "os_name",
        "signature",
        "reason",
        "item",
        *SHARE_COLUMNS,
        "group_percent",
        "os_percent",
    )
