"""Streaming jobs over incoming submissions.

The receipts seen so far and the best copy of each crash are tracked in keyed streaming state, so a batch does not read
the output of earlier batches. This state is never evicted, because submissions may arrive arbitrarily late. It costs
one short key per receipt and per crash on the executors' disks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from crashlens.functions.crash_ids import id_date
from crashlens.functions.signatures import SignatureRules
from crashlens.functions.times import utc_day
from crashlens.operators import forms, processing, submissions, volume
from crashlens.operators.sampling import SamplingPolicy, with_sampling_decision
from crashlens.plans.actions import run_concurrently
from crashlens.plans.joins import push_down_key_filter
from crashlens.plans.projection import union_all
from crashlens.plans.running import SLICE_COLUMN, with_running_sums
from crashlens.plans.scratch import cached, scratch_scope
from crashlens.sources import tables
from crashlens.sources.store import Store
from crashlens.streaming.feed import Feed
from crashlens.streaming.recent import RunningCounts
from crashlens.streaming.sinks import (
    make_idempotent_appender,
    multiplex_streams,
    build_batch_writer,
    demultiplex_batch,
)


def _drop_superseded_copies(df: DataFrame, store: Store) -> DataFrame:
    with_sort_keys_df = submissions.with_dedup_sort_keys(
        df, store[tables.WINNING_COPIES].read()
    )
    return with_sort_keys_df.where("rival IS NULL OR standing <= rival").select(
        *df.columns
    )


def _get_matching_stack_dumps(
    stack_dumps: DataFrame, crashes_df: DataFrame
) -> DataFrame:
    """Return the stack dumps that may match `crashes_df`, pruning partitions and row groups of a stored table."""
    days = sorted(
        day for (day,) in crashes_df.select(id_date("uuid")).distinct().collect()
    )
    day_col = F.col("id_date") if "id_date" in stack_dumps.columns else id_date("uuid")
    return push_down_key_filter(
        stack_dumps.where(day_col.isin(days)), crashes_df.select("uuid")
    ).drop("id_date")


def process_crashes(
    feed: Feed,
    store: Store,
    stack_dumps: DataFrame,
    rules: SignatureRules,
    policy: SamplingPolicy,
) -> list[DataStreamWriter]:
    """Maintain one row per crash ID from its best copy so far. A crash that yields no report has only an `outcome`.

    Batches are append-only. Each records which of its copies supersede another, and `read_live_reports` filters out
    the superseded rows until `remove_superseded_duplicates` deletes them.
    """
    validated_df = submissions.validate_submissions(
        feed.stream(), [*submissions.FORM_FIELDS, *policy.fields]
    )
    flagged_df = validated_df.withColumn(
        "flaw", F.coalesce("problem", forms.rejection_reason())
    )
    # Only quarantined rows need their payloads, so null out the rest before the shuffle.
    payload_columns = {
        name: F.when(F.isnotnull("flaw"), F.col(name)) for name in ("meta_json", "dump")
    }
    new_receipts_df = flagged_df.withColumns(payload_columns).dropDuplicates(
        ["receipt_id"]
    )
    sort_key = submissions.dedup_sort_key()
    best_receipts_stream = (
        submissions.filter_valid_submissions(
            submissions.validate_submissions(feed.stream(), fields=())
        )
        .groupBy("uuid")
        .agg(
            F.min_by("receipt_id", sort_key).alias("receipt_id"),
            (F.count("*") > 1).alias("has_rivals"),
        )
        .drop("uuid")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append = make_idempotent_appender(store, "process_crashes", batch_id)
        with scratch_scope(), cached(batch_df):
            arrivals_df, best_receipts_df = demultiplex_batch(batch_df)
            best_copies_df = (
                submissions.filter_valid_submissions(arrivals_df)
                .drop("dump")
                .join(best_receipts_df, "receipt_id")
            )
            skip_reason = F.when(F.col("decision") != "ACCEPT", F.lower("decision"))
            outcome = F.coalesce("flaw", skip_reason, F.lit("processed"))
            best_copies_df = with_sampling_decision(best_copies_df, policy).withColumns(
                {"outcome": outcome, "id_date": id_date("uuid")}
            )
            accepted_df = best_copies_df.where("outcome = 'processed'").withColumn(
                "report_id", F.col("receipt_id")
            )
            stacks_df = _get_matching_stack_dumps(
                stack_dumps, submissions.filter_valid_submissions(arrivals_df)
            )
            invalid_df = (
                arrivals_df.where("flaw IS NOT NULL")
                .withColumn("problem", F.col("flaw"))
                .hint("rebalance")
            )
            reports_df, *_ = run_concurrently(
                store.spark,
                lambda: processing.process_crashes(accepted_df, stacks_df, rules),
                lambda: store[tables.WINNING_COPIES].append(
                    best_copies_df.where("has_rivals").hint("rebalance")
                ),
                lambda: append(store[tables.QUARANTINE], invalid_df),
            )
            unprocessed_df = best_copies_df.where("outcome != 'processed'").select(
                "uuid", "store", "receipt_id", "outcome", "id_date"
            )
            append(store[tables.LIVE_CRASHES], union_all(reports_df, unprocessed_df))

    multiplexed_df = multiplex_streams(
        arrival=new_receipts_df, best=best_receipts_stream
    )
    return [
        build_batch_writer(
            multiplexed_df, store, "process_crashes", process_batch
        ).outputMode("update")
    ]


def read_live_reports(store: Store) -> DataFrame:
    return _drop_superseded_copies(store[tables.LIVE_CRASHES].read(), store).where(
        "outcome = 'processed'"
    )


def remove_superseded_duplicates(store: Store) -> None:
    """Rewrite the live crash partitions that contain superseded copies. Run this only while the stream is stopped."""
    crashes_table = store[tables.LIVE_CRASHES]
    best_copies_table = store[tables.WINNING_COPIES]
    if days := crashes_table.days_in(best_copies_table.read()):
        crashes_table.rewrite(
            _drop_superseded_copies(crashes_table.read_days(days), store), days
        )
        best_copies_table.drop_rows(F.lit(True))


def count_submissions(
    feed: Feed, store: Store, stack_dumps: DataFrame
) -> list[DataStreamWriter]:
    """Maintain per-minute submission counters, deduplicated by receipt ID."""
    counters = RunningCounts(store, tables.MINUTE_COUNTERS)
    new_receipts_df = (
        submissions.filter_valid_submissions(
            submissions.validate_submissions(feed.stream(), volume.FORM_FIELDS)
        )
        .withColumns(
            {
                "minute_start": volume.submission_minute(),
                "side_process": volume.out_of_process_kind(),
            }
        )
        .select(
            "uuid",
            "receipt_id",
            "minute_start",
            "side_process",
            utc_day("minute_start").alias("submitted_date"),
        )
        .dropDuplicates(["receipt_id"])
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            stack_walked_df = _get_matching_stack_dumps(
                stack_dumps, batch_df
            ).selectExpr("uuid", "true AS is_walked")
            grouped_by_minute = batch_df.join(stack_walked_df, "uuid", "left").groupBy(
                "minute_start", "submitted_date"
            )
            counts_df = grouped_by_minute.agg(
                F.count("*").alias("submitted"),
                F.count_if(F.col("side_process") == "hang").alias("hang_pair_count"),
                F.count_if(F.col("side_process") != "hang").alias("out_of_process"),
                F.count_if(F.isnull("is_walked")).alias("unprocessed"),
            )
            counters.add(counts_df, batch_id)

    return [
        build_batch_writer(new_receipts_df, store, "count_submissions", process_batch)
    ]


def read_counters_with_backlog(store: Store) -> DataFrame:
    """Return the per-minute counters with `backlog`, the running total of unprocessed submissions."""
    counters_df = (
        RunningCounts(store, tables.MINUTE_COUNTERS)
        .read()
        .withColumnRenamed("submitted_date", SLICE_COLUMN)
    )
    return with_running_sums(
        counters_df, [], ["minute_start"], backlog=F.col("unprocessed")
    )
