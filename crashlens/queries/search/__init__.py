"""Queries for searching and listing crash reports."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.times import Days
from crashlens.jobs import search_index
from crashlens.operators import search, term_index
from crashlens.operators.reports import filter_submitted_between, filter_submitted_on
from crashlens.operators.search import Criteria, PluginSearch, TextSearch
from crashlens.plans.actions import run_concurrently
from crashlens.plans.scratch import materialize
from crashlens.queries import defaults
from crashlens.queries.daily_facts import load_or_find_duplicates, narrowed
from crashlens.sources import tables
from crashlens.sources.exports import write_text
from crashlens.sources.inputs import InputTables
from crashlens.sources.store import Store


def filter_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    searches: Mapping[str, Criteria] = defaults.SAVED_SEARCHES,
    as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """Return the reports that match each named set of criteria, using a single scan."""
    inputs = InputTables(spark, data_dir)
    matched_df = search.run_searches(
        inputs.reports, inputs.product_versions, searches, as_of
    )
    return matched_df.select("search_name", "uuid", "signature")


def search_crash_text(
    spark: SparkSession,
    data_dir: str,
    *,
    searches: Mapping[str, TextSearch] = defaults.TEXT_SEARCHES,
    criteria: Criteria | None = None,
    as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """Search signatures and full stack text for words or phrases, optionally filtering reports by `criteria`."""
    inputs = InputTables(spark, data_dir)
    reports_df = search.filter_reports(
        inputs.reports, inputs.product_versions, criteria, as_of
    )
    return search.search_text(reports_df, searches).select(
        "search_name", "uuid", "signature"
    )


def update_search_index(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Index signature and stack text terms for a date range and return term statistics per product version."""
    store = Store(spark, out_dir)
    search_index.rebuild_index_partitions(
        store, InputTables(spark, data_dir).reports, Days(first_day, last_day)
    )
    return term_index.term_statistics(store[tables.SEARCH_TERMS].read())


def search_indexed_crashes(
    spark: SparkSession,
    data_dir: str,
    *,
    index_dir: str | None = None,
    terms: Sequence[str] = defaults.INDEXED_TERMS,
    fields: Sequence[str] = term_index.FIELDS,
    first_day: date | None = None,
    last_day: date | None = None,
    products: Sequence[str] = (),
    versions: Sequence[str] = (),
) -> DataFrame:
    """Look up reports matching any of `terms` in the index built by `update_search_index`, without reading stack text.

    Unindexed days are skipped. Without `index_dir`, the date range is first indexed in a scratch directory.
    """
    store = Store(spark, index_dir)
    days = Days(first_day, last_day)
    if not index_dir:
        search_index.rebuild_index_partitions(
            store, InputTables(spark, data_dir).reports, days
        )
    postings_df, reports_df = (
        narrowed(store.require(spec, days), product=products, version=versions)
        for spec in (tables.SEARCH_TERMS, tables.SEARCHABLE_REPORTS)
    )
    return term_index.find_reports(postings_df, reports_df, terms, fields)


def search_signatures(
    spark: SparkSession,
    data_dir: str,
    *,
    criteria: Criteria = defaults.SIGNATURE_SEARCH,
    as_of: datetime = defaults.AS_OF,
    limit: int = 100,
    offset: int = 0,
) -> DataFrame:
    """Return a page of the most frequent matching signatures, broken down by platform, hangs and plugin crashes."""
    inputs = InputTables(spark, data_dir)
    matched_df = search.filter_reports(
        inputs.reports, inputs.product_versions, criteria, as_of
    )
    return search.paginate_signatures(matched_df, limit, offset)


def search_plugin_crashes(
    spark: SparkSession,
    data_dir: str,
    *,
    searches: Mapping[str, PluginSearch] = defaults.PLUGIN_SEARCHES,
    criteria: Criteria | None = None,
    as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """Find plugin crashes by plugin name or filename, and count them by signature and plugin version."""
    inputs = InputTables(spark, data_dir)
    return search.search_plugins(
        search.filter_reports(inputs.reports, inputs.product_versions, criteria, as_of),
        searches,
    )


def list_signature_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    facts_dir: str | None = None,
    criteria: Criteria | None = None,
    as_of: datetime = defaults.AS_OF,
    limit: int = 100,
    offset: int = 0,
) -> DataFrame:
    """List the latest reports for each signature, optionally filtered by `criteria`, and flag duplicates.

    With `facts_dir`, duplicates are read from that store instead of being recomputed.
    """
    inputs = InputTables(spark, data_dir)
    matched_df = search.filter_reports(
        inputs.reports, inputs.product_versions, criteria, as_of
    )
    duplicates_df = load_or_find_duplicates(
        inputs.reports, facts_dir, criteria and criteria.period(as_of)
    )
    return search.paginate_latest_reports(matched_df, duplicates_df, limit, offset)


def list_signature_comments(
    spark: SparkSession,
    data_dir: str,
    *,
    criteria: Criteria | None = None,
    as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """List each signature's user comments in display order. Without `criteria`, use the last two weeks."""
    inputs = InputTables(spark, data_dir)
    if criteria:
        return search.list_comments(
            search.filter_reports(
                inputs.reports, inputs.product_versions, criteria, as_of
            )
        )
    return search.list_comments(
        filter_submitted_between(inputs.reports, as_of - timedelta(weeks=2), as_of)
    )


def scan_crash_keys(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    first_day: date = date(2024, 3, 11),
    last_day: date = date(2024, 3, 24),
    product: str | None = defaults.MAIN_PRODUCT,
    version: str | None = "10.0.1",
    os_name: str | None = "Windows NT",
    os_version_prefix: str | None = "6.1",
) -> DataFrame:
    """Write the crash IDs in a date range that pass the filters, and count the rows each filter dropped."""
    store = Store(spark, out_dir)
    reports_df = filter_submitted_on(
        InputTables(spark, data_dir).reports, Days(first_day, last_day)
    )
    scanned_df = search.with_scan_outcome(
        reports_df, product, version, os_name, os_version_prefix
    )
    outcomes_df = materialize(scanned_df.select("uuid", "report_date", "outcome"))
    run_concurrently(
        spark,
        lambda: write_text(
            outcomes_df.where("outcome = 'kept'"), "uuid", store.folder("crash_keys")
        ),
        lambda: store.save_counts("scan_crash_keys", outcomes_df, F.col("outcome")),
    )
    return outcomes_df
