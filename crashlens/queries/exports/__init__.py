"""File exports for users and downstream systems. If `facts_dir` is set, daily facts and duplicates are read from it."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.times import DAY, Days, as_utc
from crashlens.jobs import publishing
from crashlens.operators import (
    bugs,
    dashboards,
    details,
    hangs,
    rates,
    sheets,
    signatures,
    symbols,
    trends,
)
from crashlens.operators.catalog import validate_product, with_current_version_flags
from crashlens.operators.reports import PRIVATE_COLUMNS, filter_submitted_on
from crashlens.plans.actions import run_concurrently
from crashlens.plans.scratch import materialize
from crashlens.queries import defaults
from crashlens.queries.daily_facts import DailyFacts, load_or_find_duplicates, narrowed
from crashlens.queries.trends import build_trend_table
from crashlens.sources import tables
from crashlens.sources.inputs import InputTables, create_string_df
from crashlens.sources.store import Store

DASHBOARD_DAYS = (3, 7, 14, 28)


def export_processed_crashes(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    day: date | None = None,
    crash_ids: Sequence[str] = (),
) -> DataFrame:
    """Export reports as JSON documents without the private fields, and read the export back.

    An export filtered by `crash_ids` is written to a separate folder so it never overwrites a full day's export.
    """
    store = Store(spark, out_dir)
    reports = InputTables(spark, data_dir).reports
    folder = "exported_documents"
    if crash_ids:
        reports = reports.join(
            create_string_df(spark, "uuid", crash_ids), "uuid", "left_semi"
        )
        folder = "selected_documents"
    publishing.export_documents(store, reports, folder, day)
    string_columns = ("product", "version", "signature", "user_comments")
    schema = ", ".join(
        [
            *(f"{name} string" for name in ("uuid", *string_columns, "dump")),
            "addons array<struct<>>",
        ]
    )
    return publishing.read_documents(store, folder, schema).select(
        "uuid",
        "report_date",
        *string_columns,
        F.array_size("addons").alias("addon_count"),
        F.length("dump").alias("dump_chars"),
        F.arrays_overlap("keys", F.lit(list(PRIVATE_COLUMNS))).alias(
            "has_private_keys"
        ),
    )


def daily_crash_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    facts_dir: str | None = None,
    day: date | None = None,
    products: Sequence[str] = (),
    versions: Sequence[str] = (),
    report_url: str = defaults.REPORT_URL,
) -> DataFrame:
    """Publish private and public daily crash extracts, enriched with branch, bugs, active users and duplicates."""
    data = InputTables(spark, data_dir)
    reports = narrowed(
        filter_submitted_on(data.reports, Days(day, day)),
        product=products,
        version=versions,
    )
    bug_ids = bugs.bug_ids_by_signature(bugs.bug_links(data.bug_feed, reports))
    users = sheets.count_active_users_for_reports(reports, data.raw_adu)
    duplicates = load_or_find_duplicates(
        data.reports, facts_dir, day and (as_utc(day), as_utc(day + DAY))
    )
    extract = materialize(
        sheets.build_daily_extract(
            reports, data.product_versions, bug_ids, users, duplicates, report_url
        )
    )
    publishing.publish_daily_extract(Store(spark, out_dir), extract, day)
    return extract.select(*sheets.EXTRACT_COLUMNS)


def publish_module_list(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Publish each day's distinct modules with their debug identifiers, so that missing symbols can be fetched."""
    return publishing.publish_module_lists(
        Store(spark, out_dir), InputTables(spark, data_dir).reports, day
    )


def find_missing_symbols(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    products: Sequence[str] = (),
    os_names: Sequence[str] = (),
) -> DataFrame:
    """Find module builds whose frames lack function names, and publish the missing symbols in fetch priority order."""
    reports = filter_submitted_on(
        InputTables(spark, data_dir).reports, Days(first_day, last_day)
    )
    missing_symbols = materialize(
        symbols.missing_symbols(narrowed(reports, product=products, os_name=os_names))
    )
    publishing.publish_missing_symbols(Store(spark, out_dir), missing_symbols)
    return missing_symbols


def publish_crash_details(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    crash_ids: Sequence[str] = (),
) -> DataFrame:
    """Write a nested document per crash (stacks, modules, add-ons, bugs, hang partner) and return a summary of each."""
    data = InputTables(spark, data_dir)
    store = Store(spark, out_dir)
    days = Days(first_day, last_day)
    selected_reports = narrowed(filter_submitted_on(data.reports, days), uuid=crash_ids)
    bug_links = bugs.bug_links(data.bug_feed, selected_reports)
    partner_candidates = (
        hangs.filter_partner_candidates(selected_reports, data.reports)
        if first_day or last_day or crash_ids
        else data.reports
    )
    publishing.publish_details(
        store,
        details.crash_details(
            selected_reports, partner_candidates, bug_links, data.lookups
        ),
    )
    return details.summarize_details(
        narrowed(store.require(tables.CRASH_DETAILS, days), uuid=crash_ids)
    )


def _build_top_crasher_table(
    facts: DailyFacts, signature_trends: DataFrame
) -> DataFrame:
    signature_catalog = signatures.signature_catalog(
        signatures.get_first_seen_from_counts(facts.signature_counts()), facts.catalog
    )
    return sheets.build_top_crasher_table(
        signature_trends, signature_catalog, facts.catalog
    )


def export_top_crashers(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    facts_dir: str | None = None,
    version_ids: Sequence[int] = (),
    end: date = defaults.LAST_DAY,
    period_days: int = 7,
    size: int = 100,
) -> DataFrame:
    """Export each version's top crashers as CSV with trends, platform counts and affected versions."""
    signature_trends = build_trend_table(
        DailyFacts(spark, data_dir, facts_dir, version_ids), end, period_days, size
    )
    top_crashers = _build_top_crasher_table(
        DailyFacts(spark, data_dir, facts_dir), signature_trends
    )
    return publishing.export_top_crashers(Store(spark, out_dir), top_crashers)


def export_crash_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    facts_dir: str | None = None,
    layout: str = "rows",
    types: Sequence[str] = rates.REPORT_TYPES,
) -> DataFrame:
    """Export active users, sampling rate, and the count and rate per crash type as CSV.

    `layout` is one of 'rows', 'by_version' or 'by_os'.
    """
    facts = DailyFacts(spark, data_dir, facts_dir)
    (crashes, users), catalog = facts.crashes_and_users(), facts.catalog
    daily_rates = materialize(
        rates.compute_rates_by_type(crashes, users, catalog, types)
    )
    export_rates = (
        rates.compute_rates_by_type(crashes, users, catalog, types, by_os=True)
        if layout == "by_os"
        else daily_rates
    )
    publishing.export_crash_rates(Store(spark, out_dir), export_rates, catalog, layout)
    return daily_rates


def publish_product_dashboards(
    spark: SparkSession,
    data_dir: str,
    *,
    facts_dir: str,
    out_dir: str | None = None,
    end: date = defaults.LAST_DAY,
    length: int = 28,
    size: int = 20,
    product: str | None = None,
    version: str | None = None,
    signature: str | None = None,
) -> DataFrame:
    """Publish each product's stability dashboard and CSV files from stored daily facts, and return the chart data.

    Dashboards cover the versions that are current on `end`. A dashboard filtered to one product, version or top
    signature is written to the `selection` folder so it never overwrites the unfiltered dashboards.
    """
    if length not in DASHBOARD_DAYS:
        raise ValueError(f"a dashboard covers one of {DASHBOARD_DAYS} days")
    facts, days, store = (
        DailyFacts(spark, data_dir, facts_dir),
        Days.ending(end, length),
        Store(spark, out_dir),
    )
    product_filter, version_filter, signature_filter = (
        [] if value is None else [value] for value in (product, version, signature)
    )
    if product_filter:
        validate_product(facts.catalog, product)
    if product_filter or version_filter or signature_filter:
        store = Store(spark, store.folder("selection"))
    catalog = narrowed(
        facts.catalog, product_name=product_filter, version_string=version_filter
    )

    def filter_to_selected_versions(df: DataFrame) -> DataFrame:
        return df.join(catalog, "product_version_id", "left_semi")

    counts, (crashes, users) = facts.signature_counts(days), facts.crashes_and_users(
        days
    )
    top_crashers = narrowed(
        trends.top_crashers(counts, days, size).where("process_type IS NULL"),
        signature=signature_filter,
    )
    current_versions, histories, signature_trends = run_concurrently(
        spark,
        lambda: materialize(
            filter_to_selected_versions(
                with_current_version_flags(facts.catalog, end).where("is_current")
            )
        ),
        lambda: materialize(
            dashboards.build_daily_histories(top_crashers, counts, days)
        ),
        lambda: materialize(filter_to_selected_versions(build_trend_table(facts, end))),
    )
    chart_points = materialize(
        dashboards.build_chart_points(current_versions, crashes, users, histories, days)
    )
    top_changers = narrowed(
        trends.top_changers(signature_trends, catalog), signature=signature_filter
    )
    run_concurrently(
        spark,
        lambda: publishing.publish_dashboards(
            store,
            dashboards.build_product_dashboards(chart_points, histories, top_changers),
        ),
        lambda: publishing.export_crash_rates(
            store, rates.compute_rates_by_type(crashes, users, catalog), catalog
        ),
        lambda: publishing.export_top_crashers(
            store,
            _build_top_crasher_table(
                facts, narrowed(signature_trends, signature=signature_filter)
            ),
        ),
    )
    return chart_points
