"""Track which receipts the processor has already processed.

Submissions arrive late, out of order and with tied timestamps, so a time watermark cannot separate processed rows from
unprocessed ones. Instead, a ledger table records each processed receipt, partitioned by received date. A checksum of
each day's input is saved after every successful run, so only days whose checksum changed are compared with the ledger.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.text import any_of
from crashlens.functions.times import (
    DAY,
    MICROSECOND,
    Days,
    as_utc,
    merge_day_ranges,
    utc_day,
)
from crashlens.plans.joins import anti_join_keys
from crashlens.plans.scratch import materialize
from crashlens.sources import tables
from crashlens.sources.store import Store

_RECEIPT_CHECKSUMS = "receipt_tallies"


def _select_receipts(raw: DataFrame) -> DataFrame:
    return raw.select("receipt_id", utc_day("received_at").alias("received_date"))


def _compute_daily_checksums(raw: DataFrame) -> dict[str, str]:
    """Return each day's row count and sum of receipt ID hashes. Only the partial aggregates are shuffled."""
    checksum = F.concat_ws(
        ":", F.count("*"), F.sum(F.xxhash64("receipt_id").cast("decimal(38,0)"))
    )
    return {
        day.isoformat(): value
        for day, value in _select_receipts(raw)
        .groupBy("received_date")
        .agg(checksum)
        .collect()
    }


def mark_processed(store: Store, raw: DataFrame) -> None:
    store[tables.PROCESSED_RECEIPTS].append_new(_select_receipts(raw).distinct())


def _filter_new_rows(
    raw: DataFrame, new_receipts: DataFrame, processed_receipts: DataFrame
) -> DataFrame:
    """Return the rows with a new receipt, assuming every receipt is either new or processed. Joins against the smaller
    of the two sets, to avoid shuffling the forms and dumps when the backlog is too large to broadcast.
    """
    min_id, max_id, new_count = new_receipts.agg(
        F.min("receipt_id"), F.max("receipt_id"), F.count("*")
    ).first()
    in_id_range = F.col("receipt_id").between(F.lit(min_id), F.lit(max_id))
    raw = raw.where(in_id_range)
    processed_receipts = processed_receipts.where(in_id_range)
    return (
        anti_join_keys(raw, processed_receipts)
        if processed_receipts.count() < new_count
        else raw.join(new_receipts, "receipt_id", "left_semi")
    )


@contextmanager
def taking_unprocessed(store: Store, raw: DataFrame) -> Iterator[DataFrame]:
    """Yield the rows whose receipt is not in the ledger, and mark them as processed if the `with` block succeeds."""
    ledger = store[tables.PROCESSED_RECEIPTS]
    saved_checksums = store.note(_RECEIPT_CHECKSUMS)
    checksums = _compute_daily_checksums(raw)
    changed_days = {
        date.fromisoformat(day)
        for day, checksum in checksums.items()
        if saved_checksums.get(day) != checksum
    }
    day_ranges = merge_day_ranges(Days(day, day) for day in changed_days)
    time_ranges = (
        (as_utc(day_range.first), as_utc(day_range.last + DAY) - MICROSECOND)
        for day_range in day_ranges
    )
    candidate_rows = raw.where(
        any_of(F.col("received_at").between(*bounds) for bounds in time_ranges)
    )
    processed_receipts = ledger.read_days(changed_days).select("receipt_id")
    new_receipts = materialize(
        _select_receipts(candidate_rows)
        .distinct()
        .join(processed_receipts, "receipt_id", "left_anti")
    )
    yield _filter_new_rows(candidate_rows, new_receipts, processed_receipts)
    ledger.append(new_receipts)
    store.save_note(_RECEIPT_CHECKSUMS, saved_checksums | checksums)
