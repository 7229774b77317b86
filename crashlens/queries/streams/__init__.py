"""Replay a stored table through each streaming job to backfill a store before the job goes live.

The table is split into several deliveries, and the job is stopped and restarted from its checkpoint between them.
Each entry point returns the job's final table. To run the jobs on a live feed, see `crashlens.streaming`.

The two windowed jobs finish by advancing event time just far enough to close their last window. With `hand_over`,
pending windows stay open instead, so that a live run on the same feed and store can resume them.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from crashlens.functions.crash_ids import id_date
from crashlens.functions.times import floor_time
from crashlens.operators import duplicates, facts
from crashlens.operators.sampling import ACCEPT_ALL_POLICY, SamplingPolicy
from crashlens.plans.actions import get_max_timestamp
from crashlens.sources import tables
from crashlens.sources.filesystem import exists
from crashlens.sources.inputs import InputTables
from crashlens.sources.rules import load_signature_rules
from crashlens.sources.store import Store
from crashlens.streaming import hangs, reports, submissions
from crashlens.streaming.feed import Feed, replay

NUM_DELIVERIES = 3


def _prepare_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    job_name: str,
    table_name: str,
) -> tuple[InputTables, Store, Feed]:
    store = Store(spark, out_dir)
    feed_dir = store.folder(f"feeds/{job_name}")
    if exists(spark, feed_dir):
        raise ValueError(
            f"{feed_dir} has been fed before; a second replay would deliver every row again"
        )
    return InputTables(spark, data_dir), store, Feed(spark, feed_dir, table_name)


def _load_partitioned_stack_dumps(inputs: InputTables, store: Store) -> DataFrame:
    """Return stack dumps partitioned by `id_date`, rewriting them once if needed so batches can prune partitions."""
    source_df = inputs.laid_out("stack_dumps")
    table = store[tables.STACK_DUMPS]
    if "id_date" in source_df.columns:
        return source_df
    table.replace(source_df.withColumn("id_date", id_date("uuid")))
    return table.read()


def _get_last_window_close_time(
    inputs: InputTables, window_duration: timedelta, slide_duration: timedelta
) -> datetime | None:
    """Return a time just after the last non-empty window closes, including the late-arrival delay."""
    max_event_time = get_max_timestamp(inputs.reports, "date_processed")
    return max_event_time and floor_time(
        max_event_time, slide_duration
    ) + window_duration + facts.LATE_ARRIVAL_DELAY + timedelta(seconds=2)


def _replay_reports(
    inputs: InputTables,
    columns: Sequence[str],
    feed: Feed,
    writers: Sequence[DataStreamWriter],
    deliveries: int,
    close_at: datetime | None = None,
) -> None:
    arrival_col = "completed_datetime"
    replay(
        inputs.reports.select(arrival_col, *columns),
        arrival_col,
        feed,
        writers,
        deliveries,
        close_at,
    )


def stream_process_crashes(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
    policy: SamplingPolicy = ACCEPT_ALL_POLICY,
) -> DataFrame:
    """Process submissions as they arrive, generating signatures and deduplicating reports by crash ID."""
    inputs, store, feed = _prepare_stream(
        spark, data_dir, out_dir, "process_crashes", "raw_crashes"
    )
    stack_dumps_df = _load_partitioned_stack_dumps(inputs, store)
    rules = load_signature_rules(inputs.lookups)
    writers = submissions.process_crashes(feed, store, stack_dumps_df, rules, policy)
    replay(inputs.raw_crashes, "received_at", feed, writers, deliveries)
    return submissions.read_live_reports(store).select(
        "uuid",
        "date_processed",
        "product",
        "version",
        "build",
        "uptime",
        "hangid",
        "os_name",
        "signature",
        "flash_version",
        "success",
    )


def stream_submission_counters(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Maintain per-minute submission counters and the size of the unprocessed backlog."""
    inputs, store, feed = _prepare_stream(
        spark, data_dir, out_dir, "count_submissions", "raw_crashes"
    )
    writers = submissions.count_submissions(
        feed, store, _load_partitioned_stack_dumps(inputs, store)
    )
    replay(inputs.raw_crashes.drop("dump"), "received_at", feed, writers, deliveries)
    return submissions.read_counters_with_backlog(store)


def stream_signature_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
    hand_over: bool = False,
) -> DataFrame:
    """Count signatures in 12-minute tumbling windows that close two hours after they end, excluding late reports."""
    inputs, store, feed = _prepare_stream(
        spark, data_dir, out_dir, "signature_windows", "reports"
    )
    writers = reports.count_signature_windows(feed, store, inputs.product_versions)
    close_at = (
        None
        if hand_over
        else _get_last_window_close_time(
            inputs, facts.SIGNATURE_WINDOW, facts.SIGNATURE_WINDOW
        )
    )
    _replay_reports(inputs, reports.WINDOW_COLUMNS, feed, writers, deliveries, close_at)
    return store[tables.SIGNATURE_WINDOWS].read().drop("report_date")


def stream_duplicate_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
    hand_over: bool = False,
) -> DataFrame:
    """Flag duplicate reports in one-hour sliding windows that close two hours after they end."""
    inputs, store, feed = _prepare_stream(
        spark, data_dir, out_dir, "duplicates", "reports"
    )
    close_at = (
        None
        if hand_over
        else _get_last_window_close_time(
            inputs, duplicates.WINDOW, duplicates.WINDOW_STEP
        )
    )
    _replay_reports(
        inputs,
        reports.DUPLICATE_COLUMNS,
        feed,
        reports.flag_duplicates(feed, store),
        deliveries,
        close_at,
    )
    return store[tables.DUPLICATES].read().drop("report_date")


def stream_hang_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
    salts: int = hangs.NUM_SALTS,
) -> DataFrame:
    """Join the browser and plugin reports of each hang as they arrive, salting both sides into `salts` buckets."""
    inputs, store, feed = _prepare_stream(
        spark, data_dir, out_dir, "hang_pairs", "reports"
    )
    _replay_reports(
        inputs,
        hangs.COLUMNS,
        feed,
        hangs.pair_hangs(feed, store, salts=salts),
        deliveries,
    )
    return hangs.read_hang_pairs(store)


def stream_new_signatures(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Track the first occurrence of each signature per version, OS and build."""
    inputs, store, feed = _prepare_stream(
        spark, data_dir, out_dir, "new_signatures", "reports"
    )
    writers = reports.track_new_signatures(feed, store, inputs.product_versions)
    _replay_reports(inputs, reports.SIGHTING_COLUMNS, feed, writers, deliveries)
    return reports.read_live_sightings(store)


def stream_correlation_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Maintain daily module, add-on and CPU counts per signature."""
    inputs, store, feed = _prepare_stream(
        spark, data_dir, out_dir, "correlation_counts", "reports"
    )
    _replay_reports(
        inputs,
        reports.CORRELATION_COLUMNS,
        feed,
        reports.count_correlations(feed, store),
        deliveries,
    )
    return reports.live_correlation_counts(store)
