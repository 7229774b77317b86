"""Pair the browser and plugin reports (halves) of each hang as they arrive, in any order.

A stream-stream join pairs on-time halves and evicts those too old to match any on-time arrival. Every half is also
persisted. A half that arrives behind the watermark takes the late-data path instead: it is joined with the stored
halves from the surrounding days, and kept in a separate table to match future arrivals. Reports whose processing took
too long or never finished are recorded for `reports.read_late_reports`. Each half is therefore paired, awaiting a
match, or recorded as a late report.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from crashlens.functions.times import DAY, seconds_between, utc_day
from crashlens.operators.reports import with_report_date
from crashlens.plans.actions import run_concurrently
from crashlens.plans.joins import push_down_key_filter
from crashlens.plans.projection import union_all, with_once
from crashlens.plans.scratch import cached
from crashlens.sources import tables
from crashlens.sources.late_reports import LateReports
from crashlens.sources.store import Store
from crashlens.streaming.feed import Feed
from crashlens.streaming.reports import NO_SLACK, completed_within, watermark_delay
from crashlens.streaming.sinks import (
    make_idempotent_appender,
    multiplex_streams,
    advance_watermark,
    build_batch_writer,
    demultiplex_batch,
)

# Report columns that the job reads, in addition to `completed_datetime`.
COLUMNS = ("uuid", "date_processed", "signature", "hangid", "process_type")
# Maximum time between the submissions of a hang's halves, and maximum time to process either one.
MAX_PAIR_INTERVAL = 2 * DAY
MAX_PROCESSING_DELAY = 7 * DAY
NUM_SALTS = 4

_JOB_NAME = "hang_pairs"
_OTHER_SIDE = {"browser": "plugin", "plugin": "browser"}


def _is_within_processing_delay() -> Column:
    return completed_within(MAX_PROCESSING_DELAY, of="date_processed")


def _select_side(halves_df: DataFrame, side: str) -> DataFrame:
    side_exprs = (
        f"uuid AS {side}_uuid",
        f"signature AS {side}_signature",
        f"date_processed AS {side}_time",
    )
    return halves_df.where(F.col("is_plugin") == (side == "plugin")).selectExpr(
        "hangid", *side_exprs
    )


def join_hang_sides(
    browser_df: DataFrame, plugin_df: DataFrame, salts: int
) -> DataFrame:
    """Join each hang's browser and plugin halves within `MAX_PAIR_INTERVAL`. Accepts streaming or batch DataFrames.

    Both sides are salted to limit skew: the pairs of one hang form a `salts` by `salts` grid, with a join key per cell.
    Each half is replicated across one row or column, so a cell receives only about 1/`salts` of either side.
    """

    def add_salt_columns(halves_df: DataFrame, side: str) -> DataFrame:
        salted_df = halves_df.withColumn(
            f"{side}_salt", F.pmod(F.hash(f"{side}_uuid"), salts)
        )
        return salted_df.withColumn(
            f"{_OTHER_SIDE[side]}_salt", F.explode(F.lit(list(range(salts))))
        )

    # Spark derives state eviction from the time range condition. Interval arithmetic uses the session time zone, so
    # the range is padded for DST changes and the exact limit is applied to `gap_seconds`.
    padded_interval = f"INTERVAL {MAX_PAIR_INTERVAL // timedelta(hours=1) + 2} HOURS"
    return (
        add_salt_columns(browser_df, "browser")
        .join(
            add_salt_columns(plugin_df, "plugin"),
            ["hangid", "browser_salt", "plugin_salt"],
        )
        .where(
            f"plugin_time >= browser_time - {padded_interval} AND plugin_time <= browser_time + {padded_interval}"
        )
        .transform(
            with_once, gap_seconds=seconds_between("browser_time", "plugin_time")
        )
        .where(F.abs("gap_seconds") <= MAX_PAIR_INTERVAL.total_seconds())
        .withColumn("report_date", utc_day("browser_time"))
        .drop("browser_salt", "plugin_salt", "browser_time", "plugin_time")
    )


def _find_late_pairs(
    store: Store, arrived_df: DataFrame, late_df: DataFrame, salts: int
) -> DataFrame:
    """Return the pairs completed by `arrived_df` that include a late half. All halves must already be stored."""
    halves_table = store[tables.HANG_HALVES]
    late_halves_table = store[tables.LATE_HALVES]

    def get_candidate_days(df: DataFrame) -> set[date]:
        return {
            day + offset * DAY
            for day in halves_table.days_in(df)
            for offset in range(-MAX_PAIR_INTERVAL.days, MAX_PAIR_INTERVAL.days + 1)
        }

    join_inputs = (
        (
            late_df,
            push_down_key_filter(
                halves_table.read_days(get_candidate_days(late_df)),
                late_df.select("hangid"),
            ),
        ),
        (arrived_df, late_halves_table.read_days(get_candidate_days(arrived_df))),
    )
    join_sides = (
        ordering
        for new_df, stored_df in join_inputs
        for ordering in ((new_df, stored_df), (stored_df, new_df))
    )
    return union_all(
        *(
            join_hang_sides(
                _select_side(left, "browser"), _select_side(right, "plugin"), salts
            )
            for left, right in join_sides
        )
    ).distinct()


def pair_hangs(
    feed: Feed, store: Store, slack: timedelta = NO_SLACK, salts: int = NUM_SALTS
) -> list[DataStreamWriter]:
    """Return the writers that append each browser/plugin pair of a hang as soon as both halves have arrived."""
    store.pin_setting("hang_salts", str(salts))
    hangs_df = feed.stream().where(
        "hangid != '' AND coalesce(process_type, 'plugin') = 'plugin'"
    )
    halves_df = with_report_date(
        hangs_df.selectExpr(
            *COLUMNS, "completed_datetime", "process_type IS NOT NULL AS is_plugin"
        )
    )
    delay = watermark_delay(MAX_PROCESSING_DELAY, slack)
    side_streams = (
        feed.watermarked(
            _select_side(halves_df.where(_is_within_processing_delay()), side),
            f"{side}_time",
            delay,
        )
        for side in _OTHER_SIDE
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            pairs_df, all_arrived_df, ticks_df = demultiplex_batch(batch_df)
            arrived_df = all_arrived_df.where(_is_within_processing_delay())
            append = make_idempotent_appender(store, _JOB_NAME, batch_id)
            late_df = arrived_df.where(
                F.col("date_processed")
                <= advance_watermark(store, _JOB_NAME, batch_id, ticks_df, delay)
            )
            run_concurrently(
                store.spark,
                lambda: append(store[tables.HANG_HALVES], arrived_df),
                lambda: append(store[tables.LATE_HALVES], late_df),
                lambda: LateReports(store, _JOB_NAME).add(
                    all_arrived_df.where(~_is_within_processing_delay()), batch_id
                ),
            )
            if store[tables.LATE_HALVES].exists():
                late_pairs_df = _find_late_pairs(store, arrived_df, late_df, salts)
                pairs_df = pairs_df.unionByName(
                    late_pairs_df.join(
                        pairs_df, list(tables.HANG_PAIRS.key), "left_anti"
                    )
                )
            append(store[tables.HANG_PAIRS], pairs_df)

    return [
        build_batch_writer(
            multiplex_streams(
                pair=join_hang_sides(*side_streams, salts),
                half=halves_df,
                tick=feed.clock(),
            ),
            store,
            _JOB_NAME,
            process_batch,
        )
    ]


def read_hang_pairs(store: Store) -> DataFrame:
    return store[tables.HANG_PAIRS].read().drop("report_date")
