"""Jobs that ingest submissions and archived documents into the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.crash_ids import strip_id_prefix
from crashlens.functions.times import utc_day
from crashlens.operators import archive, forms, submissions
from crashlens.operators.sampling import (
    SamplingPolicy,
    normalize_submissions,
    with_sampling_decision,
)
from crashlens.plans.actions import run_concurrently
from crashlens.plans.ranking import deduplicate_by_key
from crashlens.plans.scratch import materialize, scratch_scope
from crashlens.sources import tables
from crashlens.sources.store import Store

_PAYLOAD_COLUMNS = ("meta_json", "dump")


def quarantine(store: Store, df: DataFrame) -> None:
    """Append the raw rows that have a `problem` to the quarantine table, deduplicated by `receipt_id`."""
    store[tables.QUARANTINE].append_new(
        deduplicate_by_key(df.where("problem IS NOT NULL"), ["receipt_id"])
    )


def ingest_submissions(store: Store, raw: DataFrame) -> DataFrame:
    """Parse the submissions once and return the valid, deduplicated crashes without their payload columns.

    Every receipt that cannot become a report is quarantined, even if its crash has a better copy, so the quarantine
    table does not depend on the order in which copies arrive.
    """
    validated = submissions.validate_submissions(raw).withColumn(
        "flaw", F.coalesce("problem", forms.rejection_reason())
    )
    parsed = materialize(
        validated.withColumns(
            {
                name: F.when(F.isnotnull("flaw"), F.col(name))
                for name in _PAYLOAD_COLUMNS
            }
        )
    )
    quarantine(store, parsed.withColumn("problem", F.col("flaw")))
    return submissions.deduplicate_submissions(
        submissions.filter_valid_submissions(parsed.drop("flaw", *_PAYLOAD_COLUMNS))
    )


def _with_submitted_date(df: DataFrame) -> DataFrame:
    return df.withColumn("submitted_date", utc_day("submitted_at"))


@scratch_scope()
def collect(store: Store, raw: DataFrame, policy: SamplingPolicy) -> None:
    """Store each parseable submission with its ID and sampling decision. Discarded ones are stored without payloads."""
    validated = submissions.validate_submissions(raw, policy.fields)
    with_decisions = with_sampling_decision(
        normalize_submissions(validated), policy, "crash_id"
    )
    retained_payloads = {
        name: F.when(F.col("decision") != "DISCARD", F.col(name))
        for name in _PAYLOAD_COLUMNS
    }

    def quarantine_malformed() -> None:
        malformed = materialize(
            deduplicate_by_key(
                validated.where("form IS NULL").drop("form"), ["receipt_id"]
            )
        )
        quarantine(store, malformed)
        store.save_counts("collect_submissions", malformed, F.col("problem"))

    run_concurrently(
        store.spark,
        lambda: store[tables.SUBMISSIONS].append_new(
            _with_submitted_date(with_decisions.withColumns(retained_payloads))
        ),
        quarantine_malformed,
    )


@scratch_scope()
def move_to_main_store(
    store: Store, raw: DataFrame, replace_beaten: bool = True
) -> None:
    """Write the best-ranked copy of each valid crash to the main store, and quarantine invalid submissions.

    With `replace_beaten` (the default), a better-ranked copy also overwrites the stored one.
    """
    main_table = store[tables.MAIN_STORE]
    validated = submissions.validate_submissions(raw, fields=())
    crashes = _with_submitted_date(
        submissions.deduplicate_submissions(
            submissions.filter_valid_submissions(validated)
        )
    )

    def merge_crashes() -> None:
        if replace_beaten and main_table.exists():
            stored = main_table.rows_of(
                raw.select(strip_id_prefix("uuid").alias("uuid")).distinct()
            )
            upserts = submissions.with_dedup_sort_keys(crashes, stored).where(
                "rival IS NULL OR standing < rival"
            )
            main_table.upsert(materialize(main_table.conform(upserts)))
        else:
            main_table.append_new(crashes)

    run_concurrently(store.spark, merge_crashes, lambda: quarantine(store, validated))


def resubmit_fallback_and_orphans(store: Store, raw: DataFrame) -> DataFrame:
    """Merge the rows of the fallback and orphan stores into the main store. Return the outcome of each receipt."""
    main_table = store[tables.MAIN_STORE]
    secondary_rows = deduplicate_by_key(
        raw.where(F.col("store").isin(*submissions.SECONDARY_STORES)), ["receipt_id"]
    )
    validated = materialize(
        submissions.validate_submissions(secondary_rows, fields=()).drop("form")
    )
    stored = main_table.rows_of(validated.selectExpr("crash_id AS uuid").distinct())
    outcomes = materialize(submissions.classify_resubmissions(validated, stored))
    added = submissions.filter_valid_submissions(validated).join(
        outcomes.where("outcome = 'added'"), "receipt_id", "left_semi"
    )
    run_concurrently(
        store.spark,
        lambda: main_table.append_new(_with_submitted_date(added)),
        lambda: quarantine(store, validated),
    )
    return outcomes


def load_archive(store: Store, files: DataFrame) -> DataFrame:
    """Store the valid documents by day; quarantine and count the rest. Return every file's document and status."""
    documents = materialize(archive.read_documents(files))
    run_concurrently(
        store.spark,
        lambda: store[tables.ARCHIVED_REPORTS].append_new(
            documents.where("status = 'ok'")
        ),
        lambda: store[tables.QUARANTINED_FILES].append_new(
            documents.where("status != 'ok'")
        ),
        lambda: store.save_counts("load_processed_archive", documents, F.col("status")),
    )
    return documents
