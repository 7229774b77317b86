"""Correlations between crash signatures and modules, add-ons and CPUs.

If `facts_dir` is set, counts are read from the table that `correlation_counts` writes there, and no stack text is read.
`scope` sets the date range and the thresholds.
"""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.times import ALL_DAYS, Days, as_utc
from crashlens.jobs import publishing
from crashlens.jobs.correlations import read_flag_history, update_history
from crashlens.operators import catalog, correlation_text, correlations, stacks
from crashlens.operators.correlations import (
    DEFAULT_SCOPE,
    CountConfig,
    CorrelationScope,
)
from crashlens.operators.reports import filter_submitted_on
from crashlens.plans.actions import run_concurrently
from crashlens.plans.joins import broadcast_if_measured_small
from crashlens.plans.scratch import materialize
from crashlens.queries import defaults
from crashlens.sources import exports, files, tables
from crashlens.sources.inputs import InputTables
from crashlens.sources.store import Store


def correlation_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    condense: bool = False,
    by_os_version: bool = False,
) -> DataFrame:
    """Store crash counts for each CPU, module and add-on, grouped by day, version, OS and signature."""
    table = Store(spark, out_dir)[tables.CORRELATION_COUNTS]
    days = Days(first_day, last_day)
    count_config = CountConfig(condense=condense, by_os_version=by_os_version)
    table.replace(
        correlations.count_items_by_day(
            filter_submitted_on(InputTables(spark, data_dir).reports, days),
            count_config,
        ),
        days,
    )
    return table.read()


def update_correlation_history(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    min_crashes: int = DEFAULT_SCOPE.min_crashes,
    min_gap: float = DEFAULT_SCOPE.min_gap,
) -> DataFrame:
    """Store correlations for a date range, and return since when and how consistently each module or add-on is flagged."""
    inputs = InputTables(spark, data_dir)
    store = Store(spark, out_dir)
    update_history(
        store,
        inputs.reports,
        inputs.lookups,
        CorrelationScope(first_day, last_day, min_crashes, min_gap),
    )
    return read_flag_history(store)


def load_item_counts(
    inputs: InputTables,
    facts_dir: str | None,
    count_config: CountConfig,
    days: Days = ALL_DAYS,
    versions_df: DataFrame | None = None,
) -> DataFrame:
    """Return materialized `count_items_by_group` results for `days`, optionally filtered by (`product`, `version`)."""

    def filter_versions(df: DataFrame) -> DataFrame:
        return (
            df
            if versions_df is None
            else df.join(versions_df, ["product", "version"], "left_semi")
        )

    if facts_dir:
        daily_df = filter_versions(
            Store(inputs.spark, facts_dir).require(tables.CORRELATION_COUNTS, days)
        )
        return materialize(
            correlations.roll_up_daily_counts(
                daily_df.where(F.col("kind").isin("crash", *count_config.kinds))
            )
        )
    return materialize(
        correlations.count_items_by_group(
            filter_versions(filter_submitted_on(inputs.reports, days)), count_config
        )
    )


def _find_suspect_items(counts_df: DataFrame, scope: CorrelationScope) -> DataFrame:
    return correlations.find_suspect_items(counts_df, scope.min_crashes, scope.gap)


def interesting_modules(
    spark: SparkSession,
    data_dir: str,
    *,
    facts_dir: str | None = None,
    scope: CorrelationScope = DEFAULT_SCOPE,
) -> DataFrame:
    """Find the modules loaded far more often in a signature's crashes than in all crashes on that OS."""
    counts_df = load_item_counts(
        InputTables(spark, data_dir),
        facts_dir,
        CountConfig(["module"], versions=False),
        scope.days,
    )
    return (
        _find_suspect_items(counts_df, scope)
        .drop("kind")
        .withColumnRenamed("item", "module_file")
    )


def interesting_addons(
    spark: SparkSession,
    data_dir: str,
    *,
    facts_dir: str | None = None,
    scope: CorrelationScope = DEFAULT_SCOPE,
) -> DataFrame:
    """Find the add-ons that are over-represented in a signature's crashes, with name, link and latest version."""
    inputs = InputTables(spark, data_dir)
    suspects_df = _find_suspect_items(
        load_item_counts(
            inputs, facts_dir, CountConfig(["addon"], versions=False), scope.days
        ),
        scope,
    )
    return (
        correlations.with_addon_details(suspects_df, inputs.lookups)
        .drop("kind")
        .withColumnRenamed("item", "addon_id")
    )


def component_version_breakdown(
    spark: SparkSession,
    data_dir: str,
    *,
    facts_dir: str | None = None,
    scope: CorrelationScope = DEFAULT_SCOPE,
) -> DataFrame:
    """Compare each suspect module's and add-on's version distribution for a signature with the OS baseline."""
    inputs = InputTables(spark, data_dir)
    counts_df = load_item_counts(
        inputs, facts_dir, CountConfig(["module", "addon"]), scope.days
    )
    return correlations.compute_version_breakdown(
        counts_df, _find_suspect_items(counts_df, scope), inputs.lookups
    )


def core_count_correlation(
    spark: SparkSession,
    data_dir: str,
    *,
    facts_dir: str | None = None,
    scope: CorrelationScope = DEFAULT_SCOPE,
) -> DataFrame:
    """Compare each signature's CPU and core count distribution with the OS baseline, to expose threading bugs."""
    counts_df = load_item_counts(
        InputTables(spark, data_dir),
        facts_dir,
        CountConfig(["cpu"], versions=False),
        scope.days,
    )
    return correlations.compute_cpu_shares(
        counts_df, scope.min_crashes
    ).withColumnRenamed("item", "cpu_kind")


def top_correlates(
    spark: SparkSession,
    data_dir: str,
    *,
    facts_dir: str | None = None,
    scope: CorrelationScope = DEFAULT_SCOPE,
    size: int = 300,
) -> DataFrame:
    """Return the most common CPU and the most over-represented module and add-on for the top signatures."""
    counts_df = load_item_counts(
        InputTables(spark, data_dir), facts_dir, CountConfig(versions=False), scope.days
    )
    return correlations.get_top_correlates(
        counts_df, size, scope.min_crashes, scope.gap
    )


def publish_correlation_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    facts_dir: str | None = None,
    scope: CorrelationScope = DEFAULT_SCOPE,
    as_of: datetime = defaults.AS_OF,
    beta_picks: Mapping[str, int] = defaults.BETA_PICKS,
) -> DataFrame:
    """Write the five correlation text reports for each top version, and return the lines of the module reports."""
    inputs = InputTables(spark, data_dir)
    store = Store(spark, out_dir)
    top_versions_df = broadcast_if_measured_small(
        catalog.get_top_versions(inputs.reports, as_of, beta_picks=beta_picks)
    )
    counts_df = load_item_counts(
        inputs,
        facts_dir,
        correlations.DEFAULT_COUNT_CONFIG,
        scope.days,
        top_versions_df,
    )
    suspects_df = materialize(_find_suspect_items(counts_df, scope))
    lines_df = materialize(
        correlation_text.format_all_report_lines(
            counts_df, suspects_df, inputs.lookups, scope.min_crashes
        )
    )
    _, numbered_df = run_concurrently(
        spark,
        lambda: publishing.publish_correlation_lines(
            store, lines_df, as_utc(as_of).date()
        ),
        lambda: correlation_text.with_line_numbers(
            lines_df.where(F.col("report") == correlation_text.MODULE_REPORT)
        ),
    )
    return numbered_df.select("product", "version", "line_no", "line_text")


def load_correlation_reports(
    spark: SparkSession, data_dir: str, *, report: str = correlation_text.MODULE_REPORT
) -> DataFrame:
    """Parse one type of published correlation report into rows; `data_dir` is the folder of text files."""
    lines_df = files.read_correlation_lines(spark, data_dir).where(
        F.col("report") == report
    )
    return correlation_text.parse_report_lines(lines_df).drop("report")


def module_adoption(
    spark: SparkSession,
    data_dir: str,
    *,
    prefix: str = "d2d",
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Count crashes by the first loaded module whose name starts with `prefix` (graphics acceleration by default)."""
    return stacks.module_adoption(
        filter_submitted_on(
            InputTables(spark, data_dir).reports, Days(first_day, last_day)
        ),
        prefix,
    )


def frame_frequencies(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    field: str = "function_name",
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Count how often each function, or another frame field, appears in the stacks, and export the counts as CSV."""
    reports_df = filter_submitted_on(
        InputTables(spark, data_dir).reports, Days(first_day, last_day)
    )
    frequencies_df = materialize(stacks.frame_frequencies(reports_df, field))
    exports.write_delimited(
        frequencies_df, Store(spark, out_dir).folder("frame_frequencies")
    )
    return frequencies_df
