"""Backfills, retention, compaction and subset extracts for stored tables. Input tables are never modified."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.times import Days
from crashlens.jobs import facts, maintenance, processing, summaries
from crashlens.jobs.maintenance import RetentionPolicy
from crashlens.jobs.windows import refresh_windows
from crashlens.operators.reports import with_report_date
from crashlens.plans.actions import run_concurrently
from crashlens.queries import defaults
from crashlens.sources import tables
from crashlens.sources.indexed_table import CompactionPolicy
from crashlens.sources.inputs import InputTables
from crashlens.sources.store import Store


def backfill_daily_summaries(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str,
    first_day: date,
    last_day: date,
    product: str | None = None,
) -> DataFrame:
    """Recompute a store's daily facts for a date range, optionally for a single product, and return the changes."""
    data = InputTables(spark, data_dir)
    store = Store(spark, out_dir)
    catalog = store[tables.CATALOG].read_or(data.product_versions)
    return summaries.backfill(
        store, data.reports, data.raw_adu, catalog, Days(first_day, last_day), product
    )


def backfill_report_attributes(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Backfill stored reports with their submission's release channel and the plugin process type."""
    data = InputTables(spark, data_dir)
    store = Store(spark, out_dir)
    updated_reports = processing.backfill_attributes(
        store, data.raw_crashes, data.reports
    )
    reports = (
        store[tables.REPORTS].read().select("uuid", "release_channel", "process_type")
    )
    return reports.join(
        updated_reports.select("uuid", F.lit(True).alias("changed")), "uuid", "left"
    ).fillna({"changed": False})


def apply_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: datetime = datetime(2024, 5, 15, tzinfo=UTC),
    retention: RetentionPolicy | None = None,
    windows_as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """Delete expired reports, usage rows and facts from a store, and summarize what was retained per day.

    Missing tables are first built from the input data, with signature windows built up to `windows_as_of`.
    """
    data = InputTables(spark, data_dir)
    store = Store(spark, out_dir)
    reports = data.reports
    catalog = data.product_versions
    builders = {
        tables.REPORTS: lambda: store[tables.REPORTS].replace(
            with_report_date(reports)
        ),
        tables.RAW_USAGE: lambda: store[tables.RAW_USAGE].replace(data.raw_adu),
        tables.URL_COUNTS: lambda: facts.refresh_url_facts(store, reports, catalog),
        tables.SIGNATURE_WINDOWS: lambda: refresh_windows(
            store, reports, catalog, windows_as_of, look_back=None
        ),
    }
    run_concurrently(
        spark, *(build for spec, build in builders.items() if not store[spec].exists())
    )
    return maintenance.apply_retention(
        store, catalog, as_of, retention or RetentionPolicy()
    )


def compact_store(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
    crowding: CompactionPolicy | None = None,
) -> DataFrame:
    """Compact the small files that incremental runs leave in a store's large tables, to keep lookups fast."""
    return maintenance.compact(
        Store(spark, out_dir), crowding or CompactionPolicy(), Days(first_day, last_day)
    )


def extract_recent_subset(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = defaults.LAST_DAY,
    weeks: int = 2,
) -> DataFrame:
    """Copy a consistent subset of recent data, with a Monday cutoff, to `recent_subset` for a staging environment."""
    target_dir = Store(spark, out_dir).folder("recent_subset")
    return maintenance.extract_recent(
        InputTables(spark, data_dir),
        target_dir,
        maintenance.compute_extract_cutoff(as_of, weeks),
    )
