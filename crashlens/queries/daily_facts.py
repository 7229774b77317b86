"""Daily fact tables for the entry points, either read from a store or aggregated from the input tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.text import any_of
from crashlens.functions.times import ALL_DAYS, Days
from crashlens.jobs.summaries import FACT_SOURCES, daily_facts
from crashlens.operators.duplicates import find_duplicates_in_range, find_duplicates
from crashlens.operators.facts import daily_signature_counts
from crashlens.operators.matching import resolve_versions
from crashlens.operators.reports import filter_submitted_on, filter_submitted_in_ranges
from crashlens.sources import tables
from crashlens.sources.inputs import InputTables
from crashlens.sources.store import Store
from crashlens.sources.stored_table import TableSpec


def narrowed(df: DataFrame, **allowed_values: Sequence) -> DataFrame:
    """Filter to rows that have an allowed value in each named column. An empty sequence skips that column's filter."""
    for name, values in allowed_values.items():
        df = df.where(F.col(name).isin(*values)) if values else df
    return df


def load_or_find_duplicates(
    reports_df: DataFrame,
    facts_dir: str | None,
    period: tuple[datetime, datetime] | None = None,
) -> DataFrame:
    """Return duplicate reports, optionally within `period`. Load them from `facts_dir` if set, or else compute them."""
    if facts_dir:
        days = Days(*(timestamp.date() for timestamp in period or ()))
        return (
            Store(reports_df.sparkSession, facts_dir)
            .require(tables.DUPLICATES, days)
            .drop("report_date")
        )
    return (
        find_duplicates_in_range(reports_df, *period)
        if period
        else find_duplicates(reports_df)
    )


class DailyFacts:
    """Daily facts and catalog. If `facts_dir` is set, uses the nightly run's tables there and reads no reports."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        facts_dir: str | None,
        version_ids: Sequence[int] = (),
    ) -> None:
        self._data = InputTables(spark, data_dir)
        self._version_ids = version_ids
        self._store = Store(spark, facts_dir) if facts_dir else None
        has_stored_catalog = self._store and self._store[tables.CATALOG].exists()
        self.catalog = (
            self._store[tables.CATALOG].read()
            if has_stored_catalog
            else self._data.product_versions
        )

    def _table(self, spec: TableSpec, days: Days) -> DataFrame:
        if self._store:
            facts_df = self._store.require(spec, days)
        else:
            facts_df = daily_facts(
                spec, getattr(self._data, FACT_SOURCES[spec]), self.catalog, days
            )
        return narrowed(facts_df, product_version_id=self._version_ids)

    def signature_counts(self, days: Days = ALL_DAYS) -> DataFrame:
        return self._table(tables.SIGNATURE_COUNTS, days)

    def signature_counts_within(self, date_ranges: Sequence[Days]) -> DataFrame:
        """Return signature counts for the given closed date ranges, without scanning the days between them."""
        if self._store:
            return self.signature_counts().where(
                any_of(days.cover(F.col("report_date")) for days in date_ranges)
            )
        counts_df = daily_signature_counts(
            filter_submitted_in_ranges(self._data.reports, date_ranges), self.catalog
        )
        return narrowed(counts_df, product_version_id=self._version_ids)

    def crashes_and_users(self, days: Days = ALL_DAYS) -> tuple[DataFrame, DataFrame]:
        return self._table(tables.CRASH_COUNTS, days), self._table(
            tables.ACTIVE_USERS, days
        )

    def version_days(self, days: Days) -> DataFrame:
        """Return the signature counts' `product_version_id` and `report_date`, not deduplicated, from narrow columns."""
        if self._store:
            return self.signature_counts(days)
        resolved_df = resolve_versions(
            filter_submitted_on(self._data.reports, days), self.catalog
        )
        return narrowed(resolved_df, product_version_id=self._version_ids)
