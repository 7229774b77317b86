"""Daily and windowed crash counts, crash rates and signature metadata.

If `facts_dir` is set, rates are computed from the fact tables the nightly job stores there, without reading reports.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.times import Days
from crashlens.jobs import facts as fact_jobs
from crashlens.jobs import summaries, windows
from crashlens.operators import bugs, facts, rates, signatures
from crashlens.operators.reports import filter_submitted_on, override_submission_time
from crashlens.operators.search import Criteria, filter_reports
from crashlens.plans.joins import join_null_safe
from crashlens.queries import defaults
from crashlens.queries.daily_facts import DailyFacts, narrowed
from crashlens.sources import tables
from crashlens.sources.inputs import InputTables
from crashlens.sources.store import Store


def update_daily_summaries(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Run the nightly update of the catalog, signatures, OS versions and daily facts, and summarize each stored day.

    New versions are added to the catalog, and new builds are added to existing feed versions.
    """
    store = Store(spark, out_dir)
    summaries.update_summaries(
        store, InputTables(spark, data_dir), Days(first_day, last_day)
    )
    return facts.summarize_days(*(store[spec].read() for spec in tables.DAILY_FACTS))


def daily_signature_counts(
    spark: SparkSession, data_dir: str, *, source_zone: str | None = None
) -> DataFrame:
    """Count crashes per UTC day, version, signature, process type and channel.

    If submission times were stored in local time, pass that time zone as `source_zone` to convert them to UTC.
    """
    data = InputTables(spark, data_dir)
    reports = (
        override_submission_time(
            data.reports, F.to_utc_timestamp("date_processed", source_zone)
        )
        if source_zone
        else data.reports
    )
    return facts.daily_signature_counts(reports, data.product_versions)


def daily_crash_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crashes and hangs per day, visible version, OS and crash type."""
    data = InputTables(spark, data_dir)
    return facts.daily_crash_counts(data.reports, data.product_versions)


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw usage feed into active users per day, catalog version and OS."""
    data = InputTables(spark, data_dir)
    return facts.daily_active_users(data.raw_adu, data.product_versions)


def refresh_signature_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: datetime = defaults.AS_OF,
    size: timedelta = facts.SIGNATURE_WINDOW,
    look_back: timedelta | None = windows.INITIAL_LOOKBACK,
    by_crash_time: bool = False,
) -> DataFrame:
    """Append newly finalized windows to the crash counts per signature, version and OS.

    `look_back` limits the initial load. Windows use submission time, or client crash time if `by_crash_time` is set.
    """
    data = InputTables(spark, data_dir)
    store = Store(spark, out_dir)
    windows.refresh_windows(
        store,
        data.reports,
        data.product_versions,
        as_of,
        size,
        look_back,
        by_crash_time,
    )
    return store[tables.SIGNATURE_WINDOWS].read().drop("report_date")


def build_signature_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: datetime = defaults.AS_OF,
    size: timedelta = facts.SIGNATURE_WINDOW,
) -> DataFrame:
    """Run `refresh_signature_windows` with no lookback limit, so a new store is loaded with the full history."""
    return refresh_signature_windows(
        spark, data_dir, out_dir=out_dir, as_of=as_of, size=size, look_back=None
    )


def repair_signature_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str,
    as_of: datetime = defaults.AS_OF,
    start: datetime | None = None,
    end: datetime | None = None,
    version_id: int | None = None,
    only_dirty: bool = False,
    size: timedelta = facts.SIGNATURE_WINDOW,
) -> DataFrame:
    """Recompute stored signature windows to include late reports, completed after their window was written.

    `start`, `end` and `version_id` limit the scope. With `only_dirty`, only windows known to be missing a report are
    recomputed, which is cheap enough to run after every refresh. Returns the table with each row's `count_before`.
    """
    data = InputTables(spark, data_dir)
    store = Store(spark, out_dir)
    table = store[tables.SIGNATURE_WINDOWS]
    join_keys = facts.WINDOW_KEY
    changes = windows.repair_windows(
        store,
        data.reports,
        data.product_versions,
        as_of,
        start,
        end,
        version_id,
        only_dirty,
        size,
    )
    repaired = join_null_safe(
        table.read().drop("report_date"),
        changes.select(*join_keys, "count_before"),
        join_keys,
        "left",
    )
    return repaired.withColumn(
        "count_before", F.coalesce("count_before", "crash_count")
    )


def crashes_vs_users(
    spark: SparkSession,
    data_dir: str,
    *,
    facts_dir: str | None = None,
    version_ids: Sequence[int] = (),
    first_day: date | None = None,
    last_day: date | None = None,
    selection: str = "any",
    systems: Sequence[str] = facts.OS_SHORT_NAMES,
) -> DataFrame:
    """Join unscaled report counts with active users per version, day and OS.

    `selection` is one of 'crash', 'hang' or 'any'.
    """
    daily_facts = DailyFacts(spark, data_dir, facts_dir, version_ids)
    return rates.join_crashes_with_users(
        *daily_facts.crashes_and_users(Days(first_day, last_day)), selection, systems
    )


def crashes_by_type(
    spark: SparkSession,
    data_dir: str,
    *,
    facts_dir: str | None = None,
    version_ids: Sequence[int] = (),
    first_day: date | None = None,
    last_day: date | None = None,
    types: Sequence[str] = rates.REPORT_TYPES,
) -> DataFrame:
    """Return active users and each crash type's count and per-user rate, by version, day and OS."""
    daily_facts = DailyFacts(spark, data_dir, facts_dir, version_ids)
    return rates.compute_rates_by_type(
        *daily_facts.crashes_and_users(Days(first_day, last_day)),
        daily_facts.catalog,
        types,
        by_os=True,
    )


def crash_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    facts_dir: str | None = None,
    version_ids: Sequence[int] = (),
    first_day: date | None = None,
    last_day: date | None = None,
    selection: str = "any",
) -> DataFrame:
    """Compute crashes per 100 active users for every version, by day and OS and in total, corrected for sampling."""
    daily_facts = DailyFacts(spark, data_dir, facts_dir, version_ids)
    crashes_with_users = rates.join_crashes_with_users(
        *daily_facts.crashes_and_users(Days(first_day, last_day)), selection
    )
    return rates.crash_rates(crashes_with_users, daily_facts.catalog)


def crash_rate_series(
    spark: SparkSession,
    data_dir: str,
    *,
    facts_dir: str | None = None,
    version_ids: Sequence[int] = (),
    first_day: date | None = None,
    last_day: date | None = None,
    selection: str = "any",
    by: str = "version",
) -> DataFrame:
    """Build a daily time series of crashes per 100 users, grouped by 'version', 'os' or 'kind'.

    Every day has a data point; the rate is null on days with no users.
    """
    daily_facts = DailyFacts(spark, data_dir, facts_dir, version_ids)
    days = Days(first_day, last_day)
    return rates.build_crash_rate_series(
        *daily_facts.crashes_and_users(days), daily_facts.catalog, days, selection, by
    )


def time_before_failure(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = 60,
    products: Sequence[str] = (),
    versions: Sequence[str] = (),
    os_names: Sequence[str] = (),
) -> DataFrame:
    """Compute the mean uptime before a crash per day, version and OS over each version's first `days` days."""
    data = InputTables(spark, data_dir)
    reports = narrowed(
        data.reports, product=products, version=versions, os_name=os_names
    )
    return facts.compute_time_before_failure(reports, data.product_versions, days)


def update_signature_first_builds(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Merge reports into the table that tracks when, and in which build, each signature was first seen."""
    data = InputTables(spark, data_dir)
    store = Store(spark, out_dir)
    fact_jobs.update_first_builds(
        store,
        filter_submitted_on(data.reports, Days(first_day, last_day)),
        data.product_versions,
    )
    return store[tables.FIRST_BUILDS].read().drop("week")


def signature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each signature's first occurrence, affected versions per product and linked bugs."""
    data = InputTables(spark, data_dir)
    first_seen = signatures.get_first_seen_by_version(
        data.reports, data.product_versions
    )
    known_signatures = signatures.signature_catalog(first_seen, data.product_versions)
    return signatures.with_bug_ids(
        known_signatures, bugs.bug_links(data.bug_feed, data.reports)
    )


def signature_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    criteria: Criteria | None = None,
    as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """Profile every signature: platform totals, dominant OS and the most affected product version."""
    data = InputTables(spark, data_dir)
    return signatures.build_signature_profiles(
        filter_reports(data.reports, data.product_versions, criteria, as_of)
    )


def build_frequency(
    spark: SparkSession,
    data_dir: str,
    *,
    criteria: Criteria | None = None,
    as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """Compute each signature's share of crashes per build day, to find the build that introduced it.

    A signature filter in `criteria` is applied after aggregation, so shares remain relative to all signatures.
    """
    data = InputTables(spark, data_dir)
    population_criteria = criteria and replace(criteria, signature=None)
    shares = signatures.compute_build_frequency(
        filter_reports(data.reports, data.product_versions, population_criteria, as_of)
    )
    return (
        shares.where(criteria.signature.applied_to("signature"))
        if criteria and criteria.signature
        else shares
    )
