"""Queries for crash counts by URL and domain.

With `facts_dir`, counts are read from the store maintained by `refresh_url_facts`, and no reports are scanned.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from crashlens.functions.times import Days
from crashlens.jobs import facts as fact_jobs
from crashlens.operators import dimensions, urls
from crashlens.operators.reports import filter_submitted_on
from crashlens.plans.projection import union_all
from crashlens.plans.scratch import materialize
from crashlens.queries import defaults
from crashlens.queries.daily_facts import narrowed
from crashlens.sources import tables
from crashlens.sources.inputs import InputTables
from crashlens.sources.store import Store

_LOOKBACK_DAYS = 14


def url_dimension(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Count crashes per normalized URL and append new URLs to the dimension table."""
    counts_df = materialize(
        dimensions.url_dimension(InputTables(spark, data_dir).reports)
    )
    Store(spark, out_dir)[tables.URL_DIMENSION].append_new(counts_df)
    return counts_df


def refresh_url_facts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    urls_per_day: int = 500,
    as_of: datetime | None = None,
) -> DataFrame:
    """Store crash counts for each day's top URLs by version, OS and signature, resuming after the last finalized day.

    With `as_of`, days still open at that time are deferred to a later run. Without it, a later run recomputes them.
    """
    inputs = InputTables(spark, data_dir)
    store = Store(spark, out_dir)
    fact_jobs.refresh_url_facts(
        store,
        inputs.reports,
        inputs.product_versions,
        first_day,
        last_day,
        urls_per_day,
        as_of,
    )
    return fact_jobs.read_url_facts(store)


def _load_recent_url_facts(
    inputs: InputTables, facts_dir: str | None, as_of: date
) -> DataFrame:
    days = Days.ending(as_of, _LOOKBACK_DAYS)
    if facts_dir:
        return union_all(
            *(
                Store(inputs.spark, facts_dir).require(spec, days)
                for spec in fact_jobs.URL_TABLES
            )
        )
    return urls.url_facts(
        filter_submitted_on(inputs.reports, days), inputs.product_versions
    )


def top_urls(
    spark: SparkSession,
    data_dir: str,
    *,
    facts_dir: str | None = None,
    as_of: date = defaults.LAST_DAY,
    page: int = 1,
) -> DataFrame:
    """List each version's top crashing URLs over the last two weeks, adding site ranks and masking sensitive URLs."""
    inputs = InputTables(spark, data_dir)
    return urls.top_urls(
        _load_recent_url_facts(inputs, facts_dir, as_of), inputs.top_sites, page
    )


def top_domains(
    spark: SparkSession,
    data_dir: str,
    *,
    facts_dir: str | None = None,
    as_of: date = defaults.LAST_DAY,
    page: int = 1,
) -> DataFrame:
    """List each version's top crashing domains over the last two weeks, plus the counts rolled up by ranked site."""
    inputs = InputTables(spark, data_dir)
    return urls.top_domains(
        _load_recent_url_facts(inputs, facts_dir, as_of), inputs.top_sites, page
    )


def url_drilldown(
    spark: SparkSession,
    data_dir: str,
    *,
    facts_dir: str | None = None,
    as_of: date = defaults.LAST_DAY,
    version_ids: Sequence[int] = (),
    domains: Sequence[str] = (),
    of_urls: Sequence[str] = (),
    size: int = 50,
    page: int = 1,
) -> DataFrame:
    """Drill down from each domain to its top URLs, and from each URL (or only `of_urls`) to its top signatures."""
    facts_df = _load_recent_url_facts(InputTables(spark, data_dir), facts_dir, as_of)
    facts_df = narrowed(
        facts_df, product_version_id=version_ids, url_domain=domains, url=of_urls
    )
    return urls.url_drilldown(
        facts_df.where("signature IS NOT NULL") if of_urls else facts_df, size, page
    )
