"""Operational metrics: submission volume, storage sizes and processing queue health.

`first_day` and `last_day` filter crashes by submission date.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.times import ALL_DAYS, Days, floor_time, utc_day
from crashlens.operators import health, volume
from crashlens.operators.sampling import SamplingPolicy
from crashlens.operators.submissions import (
    validate_submissions,
    get_deduplicated_crashes,
    filter_valid_submissions,
)
from crashlens.plans.actions import get_max_timestamp, run_concurrently
from crashlens.plans.scratch import materialize
from crashlens.queries import defaults
from crashlens.sources import exports, tables
from crashlens.sources.inputs import InputTables
from crashlens.sources.store import Store


def submission_counters(
    spark: SparkSession, data_dir: str, *, policy: SamplingPolicy = defaults.SAMPLING
) -> DataFrame:
    """Count submissions, sampling outcomes, hangs and out-of-process crashes per minute, hour, day, month and year."""
    validated = validate_submissions(
        InputTables(spark, data_dir).raw_crashes, [*volume.FORM_FIELDS, *policy.fields]
    )
    return volume.submission_counters(filter_valid_submissions(validated), policy)


def _write_export(store: Store, name: str, df: DataFrame) -> DataFrame:
    df = materialize(df)
    exports.write_delimited(df, store.folder(name))
    return df


def _load_crashes_for_days(data: InputTables, days: Days) -> DataFrame:
    """Load deduplicated crashes submitted in the date range, with partition pruning if the input is a main store."""
    raw_crashes = data.laid_out("raw_crashes")
    if "submitted_date" in raw_crashes.columns:
        raw_crashes = raw_crashes.where(days.cover(F.col("submitted_date")))
    crashes = get_deduplicated_crashes(raw_crashes, volume.FORM_FIELDS)
    return crashes.where(days.cover(utc_day("submitted_at")))


def submission_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Count submitted, plugin, hang and processed crashes per crash date and version, and write the result as CSV."""
    data = InputTables(spark, data_dir)
    store = Store(spark, out_dir)
    crashes = materialize(
        volume.extract_crash_attributes(
            _load_crashes_for_days(data, Days(first_day, last_day))
        )
    )
    stats, _ = run_concurrently(
        spark,
        lambda: _write_export(
            store, "submission_stats", volume.submission_stats(crashes, data.reports)
        ),
        lambda: store.save_counts(
            "submission_stats", crashes, F.when(F.isnull("crash_date"), "no crash time")
        ),
    )
    return stats


def _load_payload_sizes(data: InputTables, days: Days = ALL_DAYS) -> DataFrame:
    return volume.payload_sizes(_load_crashes_for_days(data, days), data.stack_dumps)


def dump_size_trends(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Compute payload count, median size and total size per crash date and version, and write the result as CSV."""
    data = InputTables(spark, data_dir)
    store = Store(spark, out_dir)
    sizes = materialize(_load_payload_sizes(data, Days(first_day, last_day)))
    missing_time_reason = F.when(
        F.col("payload") == "raw", "no crash time"
    )  # Raw rows only, to count each crash once.
    missing_payload_reason = F.format_string("no %s payload", "payload")
    skip_reason = F.when(F.isnull("crash_date"), missing_time_reason).when(
        F.isnull("bytes"), missing_payload_reason
    )
    size_trends, _ = run_concurrently(
        spark,
        lambda: _write_export(store, "dump_size_trends", volume.size_trends(sizes)),
        lambda: store.save_counts("dump_size_trends", sizes, skip_reason),
    )
    return size_trends


def dump_size_distribution(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Compute the exact size distribution of the raw and processed payloads, for storage planning."""
    return volume.size_distribution(
        _load_payload_sizes(InputTables(spark, data_dir), Days(first_day, last_day))
    )


def approx_dump_size_quartiles(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.001
) -> DataFrame:
    """Estimate payload size quartiles per product in one pass, for routine capacity checks."""
    return volume.approximate_quartiles(
        _load_payload_sizes(InputTables(spark, data_dir)), rank_error
    )


def threads_vs_dump_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize dump size by the number of threads in the crash."""
    data = InputTables(spark, data_dir)
    return volume.dump_size_by_thread_count(
        get_deduplicated_crashes(data.raw_crashes, fields=()), data.stack_dumps
    )


def record_processing_health(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: datetime = defaults.AS_OF,
    period: timedelta = timedelta(days=7),
    step: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Append queue backlog, processing speed and health grade for each tick in `period`, skipping ticks already stored.

    Ticks are aligned to multiples of `step`. After a gap longer than `period`, the run resumes after the last stored tick.
    """
    table = Store(spark, out_dir)[tables.PROCESSING_HEALTH]
    end = floor_time(as_of, step)
    start = floor_time(
        min(end - period, get_max_timestamp(table.read(), "tick") or end), step
    )
    table.append_new(
        health.processing_health(
            InputTables(spark, data_dir).processor_jobs, start, end, step
        )
    )
    return table.read()


def rolling_throughput(
    spark: SparkSession, data_dir: str, *, minutes: int = 5
) -> DataFrame:
    """Compute each processor's job count and mean duration over a rolling window, and flag lagging processors."""
    return health.compute_rolling_throughput(
        InputTables(spark, data_dir).processor_jobs, minutes
    )
