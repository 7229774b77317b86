"""Jobs that create or update reports.

They operate on the store's reports table, which defaults to `initial` until it is first written.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.crash_ids import id_date
from crashlens.functions.signatures import SignatureRules
from crashlens.functions.times import MICROSECOND, as_utc
from crashlens.jobs import receipts
from crashlens.jobs.intake import ingest_submissions
from crashlens.jobs.publishing import append_documents, replace_documents
from crashlens.operators import forms, processing, stacks, submissions
from crashlens.operators.reports import filter_submitted_between, with_report_date
from crashlens.plans.actions import get_max_timestamp, run_concurrently
from crashlens.plans.joins import join_lookup, push_down_key_filter
from crashlens.plans.projection import union_all
from crashlens.plans.running import with_next_ids
from crashlens.plans.scratch import lasting_result, materialize
from crashlens.sources import tables
from crashlens.sources.store import Store

PROCESSED_DOCUMENTS = "processed_documents"
# Reports newer than this may still be in flight in the processor.
REPROCESSING_DELAY = timedelta(minutes=30)


def _read_current_reports(store: Store, initial: DataFrame) -> DataFrame:
    return store[tables.REPORTS].read_or(with_report_date(initial))


def _refresh_documents(
    store: Store, days: set[date], added: DataFrame | None = None
) -> None:
    """Re-export all reports that this store processed for `days`, and append the `added` reports of other days."""
    table = store[tables.REPORTS]
    frames_table = store[tables.REPORT_FRAMES]
    if days and frames_table.exists():
        processed = table.read_days(days).join(
            frames_table.read_days(days), "uuid", "left_semi"
        )
        replace_documents(store, table.conform(processed), PROCESSED_DOCUMENTS, days)
    if added is not None:
        append_documents(
            store, table.conform(added).where(~table.on_days(days)), PROCESSED_DOCUMENTS
        )
    table.mark_followed(PROCESSED_DOCUMENTS)


def _upsert_processed_reports(
    store: Store,
    processed: DataFrame,
    initial: DataFrame,
    withdrawn: DataFrame | None = None,
) -> None:
    """Upsert reports with their frames and documents, rewriting only the partitions in which a report is replaced.

    Each `withdrawn` report is deleted, and the initial report that it had replaced, if any, is restored.
    """
    table = store[tables.REPORTS]
    frames_table = store[tables.REPORT_FRAMES]
    initial, reports = with_report_date(initial), table.conform(processed)
    if withdrawn is not None:
        uuids_to_restore = withdrawn.where("replaces_report").select("uuid")
        restored = table.conform(
            push_down_key_filter(initial, uuids_to_restore).join(
                uuids_to_restore, "uuid", "left_semi"
            )
        )
        reports = reports.unionByName(materialize(restored))
    stale_days = table.changed_days(PROCESSED_DOCUMENTS)
    upsert_tasks = (
        lambda: table.upsert(reports, initial, withdrawn),
        lambda: frames_table.upsert(processed, removed=withdrawn),
    )
    _refresh_documents(
        store,
        stale_days.union(*run_concurrently(store.spark, *upsert_tasks)),
        processed,
    )


def _read_selected_copies(store: Store, crashes: DataFrame) -> DataFrame:
    """Return the copies that earlier runs selected for these crashes, pruning partitions by the date in each ID."""
    table = store[tables.CHOSEN_COPIES]
    ids = crashes.select("uuid", id_date("uuid").alias("id_date"))
    if not table.exists():
        return table.read()
    return materialize(
        table.read_days(table.days_in(ids)).join(ids, "uuid", "left_semi")
    )


def _record_selected_copies(
    store: Store, copies: DataFrame, previous_copies: DataFrame
) -> None:
    new_copies = copies.join(
        previous_copies, list(tables.CHOSEN_COPIES.key), "left_anti"
    )
    store[tables.CHOSEN_COPIES].append(
        new_copies.withColumn("id_date", id_date("uuid"))
    )


def _reserve_report_ids(
    store: Store, crashes: DataFrame, previous_copies: DataFrame, initial: DataFrame
) -> DataFrame:
    """Assign each crash's report ID before any report is written, so that IDs stay stable across restarts."""
    table = store[tables.REPORTS]
    uuids = crashes.where(forms.rejection_reason().isNull()).select("uuid")
    stored = (table.rows_of(uuids) if table.exists() else initial).withColumn(
        "replaces_report", F.lit(True)
    )
    id_cols = ["uuid", "report_id", "replaces_report"]
    existing_ids = stored.select(*id_cols).union(
        previous_copies.select(*id_cols).dropna()
    )
    if (max_id := store.note("report_ids").get("highest")) is None:
        used_ids = union_all(
            _read_current_reports(store, initial), store[tables.CHOSEN_COPIES].read()
        ).select("report_id")
    else:
        used_ids = store.spark.range(max_id, max_id + 1, numPartitions=1).toDF(
            "report_id"
        )
    ids = materialize(processing.assign_report_ids(uuids, existing_ids, used_ids))
    store.save_note(
        "report_ids",
        {"highest": union_all(ids, used_ids).agg(F.max("report_id")).first()[0]},
    )
    return ids


def _process_submissions(
    store: Store,
    raw: DataFrame,
    stack_dumps: DataFrame,
    rules: SignatureRules,
    initial: DataFrame,
) -> DataFrame:
    with lasting_result(store.spark) as materialize_result:
        incoming = materialize(ingest_submissions(store, raw))
        previous_copies = _read_selected_copies(store, incoming)
        candidates = submissions.with_dedup_sort_keys(incoming, previous_copies)
        crashes = candidates.where("rival IS NULL OR standing <= rival").drop(
            "standing", "rival"
        )
        new_reports, ids = run_concurrently(
            store.spark,
            lambda: processing.process_crashes(crashes, stack_dumps, rules),
            lambda: _reserve_report_ids(store, crashes, previous_copies, initial),
        )
        processed, _ = run_concurrently(
            store.spark,
            lambda: materialize_result(processing.with_report_ids(new_reports, ids)),
            lambda: _record_selected_copies(
                store, crashes.join(ids, "uuid", "left"), previous_copies
            ),
        )
        rejected = crashes.where(forms.rejection_reason().isNotNull())
        withdrawn = previous_copies.where("report_id IS NOT NULL").join(
            rejected, "uuid", "left_semi"
        )
        _upsert_processed_reports(
            store, processed, initial, None if withdrawn.isEmpty() else withdrawn
        )
        return processed


def process(
    store: Store,
    raw: DataFrame,
    stack_dumps: DataFrame,
    rules: SignatureRules,
    initial: DataFrame,
    only_new: bool = False,
) -> DataFrame:
    """Process the stored crashes into reports, then upsert, publish and return those reports.

    `raw` may be any subset of the submissions. With `only_new`, receipts completed by an earlier run are skipped.
    Each crash uses its best-ranked copy so far: a worse copy is ignored, and a better one replaces the report, or
    withdraws it if that copy lacks a product or version. The final tables therefore match those of a single run
    regardless of how the submissions are batched, except for new report IDs and processing timestamps.
    """
    if only_new:
        with receipts.taking_unprocessed(store, raw) as unprocessed:
            return _process_submissions(store, unprocessed, stack_dumps, rules, initial)
    processed = _process_submissions(store, raw, stack_dumps, rules, initial)
    receipts.mark_processed(store, raw)
    return processed


def reprocess(
    store: Store,
    raw: DataFrame,
    stack_dumps: DataFrame,
    rules: SignatureRules,
    initial: DataFrame,
    predicate: Column,
    since: datetime,
    as_of: datetime,
) -> DataFrame:
    """Reprocess the reports that match `predicate`. Return each one's `outcome`: 'replaced' or 'no_source'.

    The job resumes after the last report that an earlier run selected; `since` is the initial watermark.
    """
    reports = _read_current_reports(store, initial)
    start = (store.progress("reprocess") or as_utc(since)) + MICROSECOND
    eligible = filter_submitted_between(
        reports, start, as_utc(as_of) - REPROCESSING_DELAY - MICROSECOND
    ).where(predicate)
    selected = materialize(
        eligible.selectExpr(
            "uuid", "report_id", "true AS replaces_report", "date_processed"
        )
    )
    crashes = submissions.get_deduplicated_crashes(
        submissions.filter_submissions_by_id(raw, selected)
    )
    new_reports = processing.process_crashes(
        crashes, stack_dumps.join(selected, "uuid", "left_semi"), rules
    )
    processed = materialize(
        processing.with_report_ids(new_reports, selected.drop("date_processed"))
    )
    _record_selected_copies(store, processed, _read_selected_copies(store, processed))
    _upsert_processed_reports(store, processed, reports)
    store.save_progress("reprocess", get_max_timestamp(selected, "date_processed"))
    replaced = processed.selectExpr("uuid", "'replaced' AS outcome")
    return (
        selected.select("uuid")
        .join(replaced, "uuid", "left")
        .fillna({"outcome": "no_source"})
    )


def recompute_signatures(
    store: Store, rules: SignatureRules, initial: DataFrame
) -> DataFrame:
    """Recompute all signatures with the current rules. Return the result of `find_changed_signatures`."""
    reports = _read_current_reports(store, initial)
    changed = materialize(stacks.find_changed_signatures(reports, rules))
    store[tables.REPORTS].update(
        changed.selectExpr("uuid", "report_date", "new_signature AS signature"), reports
    )
    _refresh_documents(store, store[tables.REPORTS].changed_days(PROCESSED_DOCUMENTS))
    return changed


def backfill_attributes(store: Store, raw: DataFrame, initial: DataFrame) -> DataFrame:
    """Backfill release channel and process type in the stored reports. Return the changes."""
    reports = _read_current_reports(store, initial)
    changed = materialize(
        processing.compute_attribute_corrections(
            reports, submissions.get_deduplicated_crashes(raw, ["ReleaseChannel"])
        )
    )
    store[tables.REPORTS].update(changed, reports)
    _refresh_documents(store, store[tables.REPORTS].changed_days(PROCESSED_DOCUMENTS))
    return changed


def register_plugins(store: Store, plugin_crashes: DataFrame) -> DataFrame:
    """Insert new plugins into the plugins table, and return the crashes with their `plugin_id`."""
    table = store[tables.PLUGINS]
    key = list(tables.PLUGINS.key)
    existing_plugins = table.read()
    crashes = materialize(plugin_crashes)
    new_plugins = (
        crashes.select(*key).distinct().join(existing_plugins, key, "left_anti")
    )
    table.append_new(with_next_ids(new_plugins, existing_plugins, "plugin_id", key))
    return join_lookup(crashes, table.read(), key, "uuid")
