"""Maintain signature counts per time window: append finalized windows and repair those affected by late data.

A window is stored once it is finalized, but some reports complete hours or days later. Each run therefore checks the
reports completed since the previous run and marks their stored windows as dirty. A repair recounts either the dirty
windows or a full range, and rewrites only the daily partitions in which a count changed.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.times import DAY, EPOCH, MICROSECOND, Days, as_utc, floor_time
from crashlens.operators import facts
from crashlens.operators.reports import (
    filter_submitted_between,
    filter_submitted_in_ranges,
    override_submission_time,
)
from crashlens.plans.actions import get_max_timestamp, run_concurrently
from crashlens.plans.joins import join_lookup, join_null_safe
from crashlens.plans.projection import union_all
from crashlens.plans.scratch import lasting_result
from crashlens.sources import tables
from crashlens.sources.late_reports import LateReports
from crashlens.sources.store import Store

INITIAL_LOOKBACK = 4 * DAY
# Allowed lag between a report completing and appearing in the table. Only a range repair picks up later arrivals.
INGESTION_DELAY = timedelta(hours=2)

_JOB_NAME = "signature_windows"


def count_finalized_windows(
    reports: DataFrame,
    catalog: DataFrame,
    as_of: datetime,
    start: datetime | None = None,
    size: timedelta = facts.SIGNATURE_WINDOW,
) -> DataFrame:
    """Return counts for the windows from the one containing `start` through the last one finalized at `as_of`."""
    facts.validate_window_size(size)
    end = floor_time(as_utc(as_of) - facts.LATE_ARRIVAL_DELAY, size)
    reports_in_range = filter_submitted_between(
        reports, start and floor_time(start, size), end - MICROSECOND
    )
    return facts.count_windows(
        facts.assign_report_windows(reports_in_range, catalog, size), size
    )


def _pin_window_grain(store: Store, size: timedelta, time_basis: str) -> None:
    facts.validate_window_size(size)
    store.pin_setting(
        "window_grain", f"{size.total_seconds():.0f}_seconds_of_{time_basis}_time"
    )


def _read_checkpoint_time(store: Store, key: str) -> datetime | None:
    iso_timestamp = store.note(_JOB_NAME).get(key)
    return iso_timestamp and datetime.fromisoformat(iso_timestamp)


def mark_dirty_windows(
    store: Store,
    reports: DataFrame,
    catalog: DataFrame,
    as_of: datetime,
    size: timedelta,
    last_stored_end: datetime | None,
) -> None:
    """Mark windows as dirty if they have late reports that the stream missed, or if they end by `last_stored_end` and
    have reports completed since the last call.

    A report with no completion time could have arrived at any point, so its window is marked on every call.
    """
    checkpoint = store.note(_JOB_NAME)
    late_reports = LateReports(store, _JOB_NAME)
    watermark = _read_checkpoint_time(store, "tracked_from")
    start = _read_checkpoint_time(store, "first_start")
    batch_ids = [
        batch_id
        for batch_id in late_reports.batches()
        if batch_id >= checkpoint.get("late_batch", 0)
    ]
    if last_stored_end or batch_ids:
        recent_reports = reports.where(
            F.isnull("completed_datetime")
            | (F.col("completed_datetime") >= (watermark or EPOCH))
        )
        late_arrivals = filter_submitted_between(
            recent_reports,
            start and floor_time(start, size),
            (last_stored_end or EPOCH) - MICROSECOND,
        )
        dirty_windows = facts.assign_report_windows(
            late_arrivals, catalog, size
        ).select("window_end")
        store[tables.DIRTY_WINDOWS].upsert(
            dirty_windows.union(
                late_reports.read(batch_ids).select("window_end")
            ).distinct()
        )
    if watermark:
        reports = reports.where(F.col("completed_datetime") >= watermark)
    if max_completed_at := get_max_timestamp(
        reports.where(F.col("completed_datetime") <= as_utc(as_of)),
        "completed_datetime",
    ):
        checkpoint["tracked_from"] = (max_completed_at - INGESTION_DELAY).isoformat()
    store.save_note(_JOB_NAME, checkpoint | {"late_batch": max(batch_ids, default=0)})


def refresh_windows(
    store: Store,
    reports: DataFrame,
    catalog: DataFrame,
    as_of: datetime,
    size: timedelta = facts.SIGNATURE_WINDOW,
    look_back: timedelta | None = INITIAL_LOOKBACK,
    by_crash_time: bool = False,
) -> None:
    """Append finalized windows after the last stored one. The first run covers `look_back`, or all history if None.

    A store supports a single window size and time basis. A report can arrive arbitrarily long after its crash, so with
    `by_crash_time` every run is a full refresh.
    """
    _pin_window_grain(store, size, "crash" if by_crash_time else "submission")
    table, start = store[tables.SIGNATURE_WINDOWS], (
        None if look_back is None else as_utc(as_of) - look_back
    )
    if by_crash_time:
        if start and (first_day := table.read().agg(F.min("report_date")).first()[0]):
            start = min(start, as_utc(first_day))
        table.replace(
            count_finalized_windows(
                override_submission_time(reports, F.col("client_crash_date")),
                catalog,
                as_of,
                start,
                size,
            )
        )
        return
    last_stored_end = _last_stored_window_end(store)
    if start and not last_stored_end:
        start = min(start, _read_checkpoint_time(store, "first_start") or start)
        store.save_note(_JOB_NAME, {"first_start": start.isoformat()})
    run_concurrently(
        store.spark,
        lambda: mark_dirty_windows(
            store, reports, catalog, as_of, size, last_stored_end
        ),
        lambda: table.append(
            count_finalized_windows(
                reports, catalog, as_of, last_stored_end or start, size
            )
        ),
    )


def _last_stored_window_end(store: Store) -> datetime | None:
    """Return the end of the last stored window, read from the latest non-empty partition."""
    table = store[tables.SIGNATURE_WINDOWS]
    window_ends = (
        get_max_timestamp(table.read_days({day}), "window_end")
        for day in sorted(table.days(), reverse=True)
    )
    return next(filter(None, window_ends), None)


def _diff_window_counts(stored: DataFrame, recounted: DataFrame) -> DataFrame:
    """Return the recounted rows that differ from the stored ones, with `count_before`. Deleted rows have null counts."""
    key_cols = [*facts.WINDOW_KEY, "report_date"]
    counts = F.struct(*stored.drop(*key_cols).columns)
    combined = union_all(
        stored.select(*key_cols, counts.alias("old")),
        recounted.select(*key_cols, counts.alias("new")),
    )
    changes = (
        combined.groupBy(*key_cols)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .where("NOT old <=> new")
    )
    return changes.selectExpr(
        *key_cols, "new.*", "coalesce(old.crash_count, 0) AS count_before"
    )


def repair_windows(
    store: Store,
    reports: DataFrame,
    catalog: DataFrame,
    as_of: datetime,
    start: datetime | None = None,
    end: datetime | None = None,
    version_id: int | None = None,
    only_dirty: bool = False,
    size: timedelta = facts.SIGNATURE_WINDOW,
) -> DataFrame:
    """Recount the finalized windows that end in (`start`, `end`], including any that were never stored.

    `version_id` limits the recount to one version. `only_dirty` limits it to the dirty windows, and reads reports only
    for their days. Returns the changed rows, each with its `count_before`.
    """
    _pin_window_grain(store, size, "submission")
    table = store[tables.SIGNATURE_WINDOWS]
    dirty_table = store[tables.DIRTY_WINDOWS]
    last_stored_end = _last_stored_window_end(store)
    repair_end = floor_time(
        min(as_utc(as_of) - facts.LATE_ARRIVAL_DELAY, as_utc(end or as_of)), size
    )

    def assign_windows(df: DataFrame, start_time: datetime | None) -> DataFrame:
        reports_in_range = filter_submitted_between(
            df, start_time and floor_time(start_time, size), repair_end - MICROSECOND
        )
        return facts.assign_report_windows(reports_in_range, catalog, size)

    def in_repair_range() -> Column:
        return (F.col("window_end") <= repair_end) & (
            F.col("window_end") > as_utc(start) if start else True
        )

    mark_dirty_windows(store, reports, catalog, as_of, size, last_stored_end)
    if last_stored_end and last_stored_end < repair_end:
        # The next refresh resumes after the last stored window, so mark these dirty in case this repair skips any.
        dirty_table.upsert(
            assign_windows(reports, last_stored_end).select("window_end").distinct()
        )

    with lasting_result(store.spark) as persist_result:
        days = Days(
            start and floor_time(min(as_utc(start), repair_end), size).date(),
            repair_end.date(),
        )
        if only_dirty:
            dirty_windows = dirty_table.read().where(in_repair_range())
            days = table.days_in(
                dirty_windows.withColumn("report_date", facts.window_start_date(size))
            )
            reports = filter_submitted_in_ranges(
                reports, [Days(day, day + (size - MICROSECOND)) for day in days]
            )

        def filter_to_scope(df: DataFrame) -> DataFrame:
            df = (
                df
                if version_id is None
                else df.where(F.col("product_version_id") == version_id)
            )
            return (
                join_lookup(df, dirty_windows, ["window_end"], "signature", "left_semi")
                if only_dirty
                else df
            )

        recounted = facts.count_windows(
            filter_to_scope(assign_windows(reports, start)), size
        )
        changes = persist_result(
            _diff_window_counts(
                filter_to_scope(table.read_days(days).where(in_repair_range())),
                recounted,
            )
        )
    if changed_days := table.days_in(changes):
        unchanged_rows = join_null_safe(
            table.read_days(changed_days),
            changes.select(*facts.WINDOW_KEY),
            facts.WINDOW_KEY,
            "left_anti",
        )
        table.rewrite(
            union_all(unchanged_rows, changes.where("crash_count > 0")), changed_days
        )
    if version_id is None:
        dirty_table.drop_rows(in_repair_range())
    return changes
