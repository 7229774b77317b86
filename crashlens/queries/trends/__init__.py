"""Queries for top crashers, their trends and signature histories.

With `facts_dir`, counts are read from the store maintained by the nightly and hourly jobs, and no reports are scanned.
`version_ids` and `signatures` filter the result rows without affecting their values.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from crashlens.functions.times import Days, as_utc, merge_day_ranges
from crashlens.jobs import service, spikes
from crashlens.jobs.windows import count_finalized_windows
from crashlens.operators import bugs, correlations, sheets, trends
from crashlens.operators.spikes import SpikeRule
from crashlens.plans.actions import run_concurrently
from crashlens.plans.scratch import materialize
from crashlens.queries import defaults
from crashlens.queries.correlations import load_item_counts
from crashlens.queries.daily_facts import DailyFacts, load_or_find_duplicates, narrowed
from crashlens.sources import tables
from crashlens.sources.inputs import InputTables
from crashlens.sources.rules import load_signature_rules
from crashlens.sources.store import Store


def build_trend_table(
    facts: DailyFacts, end: date, period_days: int = 7, size: int = 100
) -> DataFrame:
    """Build the top crasher trends, including per-platform counts, for reuse by other entry points."""
    period_ends = trends.get_latest_fact_dates(facts.version_days(Days(last=end)), end)
    periods = merge_day_ranges(
        Days.ending(period_end, 2 * max(period_days, 1))
        for period_end in period_ends.values()
    )
    return trends.top_crasher_trends(
        facts.signature_counts_within(periods), period_ends, period_days, size
    )


def top_crasher_trends(
    spark: SparkSession,
    data_dir: str,
    *,
    facts_dir: str | None = None,
    version_ids: Sequence[int] = (),
    end: date = defaults.LAST_DAY,
    period_days: int = 7,
    size: int = 100,
) -> DataFrame:
    """Return each version's top signatures in its latest period, with the change from the previous period."""
    trends_df = build_trend_table(
        DailyFacts(spark, data_dir, facts_dir, version_ids), end, period_days, size
    )
    return trends_df.drop("win_count", "mac_count", "linux_count")


def top_crashers(
    spark: SparkSession,
    data_dir: str,
    *,
    facts_dir: str | None = None,
    version_ids: Sequence[int] = (),
    first_day: date = defaults.FIRST_DAY,
    last_day: date = defaults.LAST_DAY,
    size: int = 100,
) -> DataFrame:
    """List each version's most frequent signatures over a date range, overall and per process type."""
    days = Days(first_day, last_day)
    return trends.top_crashers(
        DailyFacts(spark, data_dir, facts_dir, version_ids).signature_counts(days),
        days,
        size,
    )


def top_changers(
    spark: SparkSession,
    data_dir: str,
    *,
    facts_dir: str | None = None,
    end: date = defaults.LAST_DAY,
    period_days: int = 7,
    size: int = 15,
) -> DataFrame:
    """List the top crashers that rose and fell most, per version and across each product's versions."""
    facts = DailyFacts(spark, data_dir, facts_dir)
    return trends.top_changers(
        build_trend_table(facts, end, period_days), facts.catalog, size
    )


def signature_rankings(
    spark: SparkSession, data_dir: str, *, facts_dir: str | None = None
) -> DataFrame:
    """Rank signatures per day across all versions: overall, by process type, by channel and by both."""
    return trends.signature_rankings(
        DailyFacts(spark, data_dir, facts_dir).signature_counts()
    )


def signature_daily_history(
    spark: SparkSession,
    data_dir: str,
    *,
    facts_dir: str | None = None,
    signatures: Sequence[str] = (),
    only_versions: Sequence[int] = (),
    first_day: date = defaults.FIRST_DAY,
    last_day: date = defaults.LAST_DAY,
) -> DataFrame:
    """Return each signature's daily crash distribution over a date range, for all versions or `only_versions`."""
    days = Days(first_day, last_day)
    counts_df = DailyFacts(spark, data_dir, facts_dir, only_versions).signature_counts(
        days
    )
    return trends.signature_daily_history(
        narrowed(counts_df, signature=signatures), days
    )


def signature_history(
    spark: SparkSession,
    data_dir: str,
    *,
    facts_dir: str | None = None,
    version_ids: Sequence[int] = (),
    signatures: Sequence[str] = (),
    as_of: datetime = defaults.AS_OF,
    length: timedelta = timedelta(days=7),
    steps: int = 14,
) -> DataFrame:
    """Return each signature's share of its version's crashes in equal-width time buckets."""
    inputs = InputTables(spark, data_dir)
    start = as_utc(as_of) - length
    if facts_dir:
        windows_df = Store(spark, facts_dir).require(
            tables.SIGNATURE_WINDOWS, Days(start.date(), as_utc(as_of).date())
        )
    else:
        windows_df = count_finalized_windows(
            inputs.reports, inputs.product_versions, as_of, start
        )
    history_df = trends.signature_history(
        narrowed(windows_df, product_version_id=version_ids), as_of, length, steps
    )
    return narrowed(history_df, signature=signatures)


def triage_top_crashers(
    spark: SparkSession,
    data_dir: str,
    *,
    facts_dir: str | None = None,
    end: date = defaults.LAST_DAY,
    period_days: int = 7,
) -> DataFrame:
    """Build the release team's triage sheet: top crashers with duplicate counts, open bugs and the top suspect module.

    If given, `facts_dir` must also contain duplicates and correlation counts. Only small report columns are then read.
    """
    inputs = InputTables(spark, data_dir)
    facts = DailyFacts(spark, data_dir, facts_dir)
    reports_df = inputs.reports
    catalog = facts.catalog
    trends_df, duplicate_counts_df, module_counts = run_concurrently(
        spark,
        lambda: build_trend_table(facts, end, period_days),
        lambda: materialize(
            sheets.count_daily_duplicates(
                reports_df, catalog, load_or_find_duplicates(reports_df, facts_dir)
            )
        ),
        lambda: load_item_counts(
            inputs,
            facts_dir,
            correlations.CountConfig(kinds=["module"], versions=False),
        ),
    )
    bug_links_df = bugs.bug_links(inputs.bug_feed, reports_df)
    return sheets.build_triage_sheet(
        trends_df,
        period_days,
        catalog,
        duplicate_counts_df,
        bug_links_df,
        correlations.find_suspect_items(module_counts),
    )


def submissions_to_top_crashers(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    end: date = defaults.LAST_DAY,
) -> DataFrame:
    """Run the full pipeline: process pending submissions, update daily facts and publish each version's top crashers.

    Runs are incremental: only unprocessed submissions are ingested, and only the affected days are recomputed.
    """
    inputs = InputTables(spark, data_dir)
    store = Store(spark, out_dir)
    service.run_service(store, inputs, load_signature_rules(inputs.lookups), end)
    return store[tables.TOP_CRASHER_LISTS].read()


def detect_signature_spikes(
    spark: SparkSession,
    data_dir: str,
    *,
    facts_dir: str | None = None,
    out_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    baseline_days: int = SpikeRule.baseline_days,
    least_count: int = SpikeRule.least_count,
    factor: float = SpikeRule.factor,
) -> DataFrame:
    """Compare each signature's daily share of a product's crashes to a trailing baseline; store an alert per spike."""
    facts = DailyFacts(spark, data_dir, facts_dir)
    rule = SpikeRule(baseline_days, least_count, factor)
    return spikes.detect_and_alert_spikes(
        Store(spark, out_dir),
        facts.signature_counts,
        facts.catalog,
        Days(first_day, last_day),
        rule,
    )
