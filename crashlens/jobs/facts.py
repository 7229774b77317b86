"""Jobs that incrementally update the URL, duplicate and first-seen tables."""

from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.times import DAY, Days, as_utc, utc_day, week_start
from crashlens.operators import duplicates, facts, signatures, urls
from crashlens.operators.reports import filter_submitted_on, with_report_date
from crashlens.plans.actions import get_max_timestamp, run_concurrently
from crashlens.plans.scratch import materialize, scratch_scope
from crashlens.sources import tables
from crashlens.sources.indexed_table import IndexedTable
from crashlens.sources.store import Store

URL_TABLES = {
    tables.URL_COUNTS: "signature IS NULL",
    tables.URL_SIGNATURE_COUNTS: "signature IS NOT NULL",
}


def _last_finalized_day(timestamp: datetime) -> date:
    return (as_utc(timestamp) - facts.LATE_ARRIVAL_DELAY).date() - DAY


@scratch_scope()
def refresh_url_facts(
    store: Store,
    reports: DataFrame,
    catalog: DataFrame,
    first_day: date | None = None,
    last_day: date | None = None,
    urls_per_day: int = 500,
    as_of: datetime | None = None,
) -> None:
    """Replace the URL facts of some days. Without `first_day`, start after the last day that was stored settled.

    With `as_of`, only the days settled by then are stored. Without it the latest report tells the time, and a day that
    is still open is stored for now and counted again by the next run.
    """
    watermark = store.progress("url_facts")
    next_day = watermark and watermark.date() + DAY
    if as_of:
        last_day = min(last_day or date.max, _last_finalized_day(as_of))
    if (first_day := first_day or next_day) and last_day and first_day > last_day:
        return
    days = Days(first_day, last_day)
    url_facts = materialize(
        urls.url_facts(filter_submitted_on(reports, days), catalog, urls_per_day)
    )
    writes = (
        partial(store[spec].replace, url_facts.where(predicate), days)
        for spec, predicate in URL_TABLES.items()
    )
    run_concurrently(store.spark, *writes)
    now = as_of or get_max_timestamp(
        filter_submitted_on(reports, Days(first_day)), "date_processed"
    )
    if now and not (next_day and first_day > next_day):
        finalized_day = _last_finalized_day(min(as_utc(now), datetime.now(UTC)))
        store.save_progress(
            "url_facts", as_utc(min(last_day or date.max, finalized_day))
        )


@scratch_scope()
def store_duplicates(
    store: Store, reports: DataFrame, start: datetime | None, end: datetime | None
) -> None:
    """Append the duplicates found in the windows that end between `start` and `end`.

    Existing rows are never overwritten, and only the date partitions that overlap those windows are read.
    """
    table = store[tables.DUPLICATES]
    detected = with_report_date(duplicates.find_duplicates(reports, start, end))
    days = Days(
        start and (as_utc(start) - duplicates.WINDOW).date(), end and as_utc(end).date()
    )
    table.append(
        detected.join(
            table.read().where(days.cover(F.col("report_date"))), "uuid", "left_anti"
        )
    )


def read_url_facts(store: Store) -> DataFrame:
    return (
        store[tables.URL_COUNTS]
        .read()
        .unionByName(store[tables.URL_SIGNATURE_COUNTS].read())
    )


def _with_week(df: DataFrame) -> DataFrame:
    return df.withColumn("week", week_start(utc_day("first_report")))


def _compute_upserts(
    sightings: DataFrame, stored: DataFrame, key: list[str]
) -> DataFrame:
    """Return the rows that are new or lower a stored value, with each non-key column set to its minimum."""
    value_cols = [name for name in sightings.columns if name not in key]
    existing = stored.select(*key, F.struct(*value_cols).alias("known"))
    merged = sightings.join(existing, key, "left").withColumns(
        {name: F.least(name, f"known.{name}") for name in value_cols}
    )
    return materialize(
        merged.where(~F.struct(*value_cols).eqNullSafe(F.col("known"))).drop("known")
    )


@scratch_scope()
def merge_sightings(table: IndexedTable, sightings: DataFrame) -> None:
    """Upsert the minimum of each non-key column per key, so that the merge is idempotent and order-independent."""
    sightings = materialize(sightings)
    table.upsert(
        _with_week(
            _compute_upserts(sightings, table.rows_of(sightings), list(table.spec.key))
        )
    )


@scratch_scope()
def update_first_builds(store: Store, reports: DataFrame, catalog: DataFrame) -> None:
    """Merge reports into the per-build first-seen table, and recompute the rollup only for the groups that changed.

    Only the weekly partitions that contain these reports' groups are read. The rollup is written first, so that a
    retry after a failure still detects the same changes.
    """
    table = store[tables.BUILD_SIGHTINGS]
    rollup_table = store[tables.FIRST_BUILDS]
    key = list(table.spec.key)
    group_key = list(rollup_table.spec.key)
    sightings = materialize(signatures.get_first_seen_by_build(reports, catalog))
    stored = materialize(
        table.rows_of(sightings.select(*group_key).distinct()).drop("week")
    )
    upserts = _compute_upserts(sightings, stored, key)
    unchanged_in_groups = stored.join(upserts, group_key, "left_semi").join(
        upserts, key, "left_anti"
    )
    rollup_table.upsert(
        materialize(
            _with_week(
                signatures.roll_up_first_builds(
                    upserts.unionByName(unchanged_in_groups)
                )
            )
        )
    )
    table.upsert(_with_week(upserts))
