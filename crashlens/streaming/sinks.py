"""Helpers for `foreachBatch` sinks that write to a store. A batch may be replayed after a failure."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from crashlens.functions.times import EPOCH, floor_time
from crashlens.plans.actions import get_max_timestamp
from crashlens.plans.projection import union_all
from crashlens.sources.store import Store
from crashlens.sources.stored_table import StoredTable
from crashlens.streaming.feed import CLOCK_COLUMN


def build_batch_writer(
    rows: DataFrame,
    store: Store,
    job: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    return rows.writeStream.option(
        "checkpointLocation", store.folder(f"checkpoints/{job}")
    ).foreachBatch(process_batch)


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union streams from one feed, so that each batch holds every stream's output for the same input files."""
    return union_all(
        *(df.select(F.struct("*").alias(name)) for name, df in streams.items())
    )


def demultiplex_batch(batch_df: DataFrame) -> list[DataFrame]:
    return [
        batch_df.where(F.isnotnull(name)).select(f"{name}.*")
        for name in batch_df.columns
    ]


def append_missing(table: StoredTable, rows: DataFrame) -> None:
    """Append rows whose key is not already in their day partition, or in the table if it has no day column."""
    if not table.spec.day:
        table.append_new(rows)
    elif days := table.days_in(rows):
        table.append_new(rows, days)


def make_idempotent_appender(
    store: Store, job: str, batch_id: int
) -> Callable[[StoredTable, DataFrame], None]:
    """Return a function that appends a batch's rows exactly once. Only a retried batch has to read existing data."""
    if store.note(f"begun/{job}").get("batch_id") == batch_id:
        return append_missing
    store.save_note(f"begun/{job}", {"batch_id": batch_id})
    return lambda table, rows: table.append(rows)


def advance_watermark(
    store: Store, job: str, batch_id: int, clock_df: DataFrame, delay: timedelta
) -> datetime:
    """Save this batch's watermark and return the cutoff at or before which Spark treats its rows as late.

    The cutoff is the watermark from two batches ago, because the previous batch used it to evict state.
    """

    def get_watermark_key(batch_number: int) -> str:
        return f"watermarks/{job}/{batch_number % 3}"

    def load_watermark(batch_number: int) -> datetime:
        return (
            datetime.fromisoformat(
                store.note(get_watermark_key(batch_number))["watermark"]
            )
            if batch_number >= 0
            else EPOCH
        )

    max_event_time = floor_time(
        get_max_timestamp(clock_df, CLOCK_COLUMN) or EPOCH, timedelta(milliseconds=1)
    )
    store.save_note(
        get_watermark_key(batch_id),
        {
            "watermark": max(
                load_watermark(batch_id - 1), max_event_time - delay
            ).isoformat()
        },
    )
    return load_watermark(batch_id - 2)
