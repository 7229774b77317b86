"""Streaming jobs over processed reports, which arrive in order of completion.

Lateness is determined by a report's own timestamps, never by when its batch ran, so results do not depend on batch
boundaries or restarts. Watermarks only control state eviction. If files can be delivered out of order, `slack` extends
state retention by that amount. A report that still arrives after its window has closed is saved as late, not dropped.
"""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from crashlens.functions.times import seconds_between
from crashlens.jobs.facts import merge_sightings
from crashlens.operators import correlations, duplicates, facts, signatures
from crashlens.operators.reports import with_report_date
from crashlens.plans.actions import run_concurrently
from crashlens.plans.projection import union_all
from crashlens.plans.scratch import cached
from crashlens.sources import tables
from crashlens.sources.late_reports import LateReports
from crashlens.sources.store import Store
from crashlens.streaming.feed import Feed
from crashlens.streaming.recent import BatchRingBuffer, RunningCounts
from crashlens.streaming.sinks import (
    append_missing,
    multiplex_streams,
    advance_watermark,
    build_batch_writer,
    demultiplex_batch,
)

# Report columns that each job reads in addition to `completed_datetime`.
SIGHTING_COLUMNS = (
    "date_processed",
    "product",
    "version",
    "build",
    "os_name",
    "signature",
)
WINDOW_COLUMNS = (
    *SIGHTING_COLUMNS,
    "uuid",
    "os_version",
    "uptime",
    "hangid",
    "process_type",
)
DUPLICATE_COLUMNS = (
    *duplicates.DUPLICATE_KEY_COLUMNS,
    "uuid",
    "date_processed",
    "client_crash_date",
    "install_age",
    "uptime",
)
CORRELATION_COLUMNS = (
    "date_processed",
    "product",
    "version",
    "os_name",
    "os_version",
    "signature",
    "reason",
    "addons",
    "dump",
)

NO_SLACK = timedelta()


def completed_within(max_delay: timedelta, of: str) -> Column:
    return (
        seconds_between(of, "completed_datetime") <= max_delay.total_seconds()
    ).eqNullSafe(True)


def watermark_delay(max_delay: timedelta, slack: timedelta) -> timedelta:
    """Return the watermark delay, plus one second because Spark treats a row exactly at the watermark as late."""
    return max_delay + slack + timedelta(seconds=1)


def _is_on_time() -> Column:
    return completed_within(facts.LATE_ARRIVAL_DELAY, of="window_end")


def _build_window_writers(
    feed: Feed,
    store: Store,
    job: str,
    windowed_df: DataFrame,
    slack: timedelta,
    aggregate: Callable[[DataFrame], DataFrame],
    write: Callable[[DataFrame], None],
) -> list[DataStreamWriter]:
    """Write the `aggregate` result for each closed window, and save the late rows of `windowed_df` separately.

    Both outputs share one query, so each batch can tell exactly which of its rows arrived behind the watermark.
    """
    delay = watermark_delay(facts.LATE_ARRIVAL_DELAY, slack)
    results_stream = aggregate(
        feed.watermarked(windowed_df.where(_is_on_time()), "window_end", delay)
    )
    arrivals_stream = windowed_df.select(
        "uuid", "date_processed", "completed_datetime", "window_end"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            results_df, arrivals_df, clock_df = demultiplex_batch(batch_df)
            is_closed = F.col("window_end") <= advance_watermark(
                store, job, batch_id, clock_df, delay
            )
            late_df = arrivals_df.where(~_is_on_time() | is_closed)
            run_concurrently(
                store.spark,
                lambda: write(results_df),
                lambda: LateReports(store, job).add(late_df, batch_id),
            )

    return [
        build_batch_writer(
            multiplex_streams(
                result=results_stream, arrival=arrivals_stream, tick=feed.clock()
            ),
            store,
            job,
            process_batch,
        )
    ]


def read_late_reports(store: Store, job: str = "signature_windows") -> DataFrame:
    """Return the late reports saved by `job`: 'signature_windows', 'duplicates' or 'hang_pairs'."""
    return LateReports(store, job).read()


def count_signature_windows(
    feed: Feed, store: Store, catalog: DataFrame, slack: timedelta = NO_SLACK
) -> list[DataStreamWriter]:
    """Write each signature window once, after it closes. Late reports are handled by `repair_windows`."""
    report_columns = (
        "uuid",
        "date_processed",
        "completed_datetime",
        "uptime",
        "hangid",
        "process_type",
    )
    windowed_df = facts.assign_report_windows(feed.stream(), catalog).select(
        *facts.WINDOW_KEY, *report_columns
    )
    write = partial(append_missing, store[tables.SIGNATURE_WINDOWS])
    return _build_window_writers(
        feed, store, "signature_windows", windowed_df, slack, facts.count_windows, write
    )


def flag_duplicates(
    feed: Feed, store: Store, slack: timedelta = NO_SLACK
) -> list[DataStreamWriter]:
    """Write each window's duplicates after it closes. Windows close in order, so the earliest takes precedence.

    One stateful operator finds each group's leader and a second joins it to the buffered members, so a group is never
    collected into a single value.
    """

    def write_links(links_df: DataFrame) -> None:
        append_missing(
            store[tables.DUPLICATES],
            with_report_date(duplicates.get_earliest_links(links_df)),
        )

    windowed_df = duplicates.assign_to_windows(feed.stream())
    return _build_window_writers(
        feed,
        store,
        "duplicates",
        windowed_df,
        slack,
        duplicates.window_links,
        write_links,
    )


def _get_sightings_buffer(store: Store) -> BatchRingBuffer:
    return BatchRingBuffer(
        store, tables.BUILD_SIGHTINGS.name, tables.BUILD_SIGHTINGS.columns
    )


def _aggregate_first_sightings(sightings_df: DataFrame) -> DataFrame:
    return sightings_df.groupBy(*tables.BUILD_SIGHTINGS.key).agg(
        F.min("first_report").alias("first_report")
    )


def track_new_signatures(
    feed: Feed, store: Store, catalog: DataFrame
) -> list[DataStreamWriter]:
    """Maintain the first-seen time per signature, version, OS and build for `read_live_sightings`."""
    buffer = _get_sightings_buffer(store)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        buffer.add(signatures.get_first_seen_by_build(batch_df, catalog), batch_id)
        if buffer.is_full_after(batch_id):
            merge_sightings(
                store[tables.BUILD_SIGHTINGS], _aggregate_first_sightings(buffer.read())
            )

    return [
        build_batch_writer(
            feed.stream().select(*SIGHTING_COLUMNS),
            store,
            "new_signatures",
            process_batch,
        )
    ]


def read_live_sightings(store: Store) -> DataFrame:
    return _aggregate_first_sightings(
        union_all(
            store[tables.BUILD_SIGHTINGS].read(), _get_sightings_buffer(store).read()
        )
    )


def _running_correlation_counts(store: Store) -> RunningCounts:
    return RunningCounts(
        store, tables.LIVE_CORRELATION_COUNTS, ["report_date", *correlations.GROUP_KEY]
    )


def count_correlations(
    feed: Feed,
    store: Store,
    counting: correlations.CountConfig = correlations.DEFAULT_COUNT_CONFIG,
) -> list[DataStreamWriter]:
    """Maintain the counts for `live_correlation_counts`. A late report counts toward its own day, however old."""
    running_counts = _running_correlation_counts(store)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        running_counts.add(
            correlations.count_items_by_day(batch_df, counting), batch_id
        )

    reports_df = feed.stream().where("os_name IS NOT NULL").select(*CORRELATION_COLUMNS)
    return [build_batch_writer(reports_df, store, "correlation_counts", process_batch)]


def live_correlation_counts(store: Store) -> DataFrame:
    return _running_correlation_counts(store).read()
