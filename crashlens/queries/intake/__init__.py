"""Ingestion, storage and lookup of raw crashes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.crash_ids import id_variants
from crashlens.functions.times import Days
from crashlens.jobs import intake
from crashlens.operators import submissions
from crashlens.operators.sampling import SamplingPolicy
from crashlens.plans.joins import push_down_key_filter
from crashlens.plans.scratch import materialize, scratch_scope
from crashlens.queries import defaults
from crashlens.sources import files, tables
from crashlens.sources.inputs import InputTables, table_path, create_string_df
from crashlens.sources.store import Store
from crashlens.sources.stored_table import TableSpec


def collect_submissions(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    policy: SamplingPolicy = defaults.SAMPLING,
) -> DataFrame:
    """Assign each submission a date-stamped crash ID and a sampling decision on whether to process it, and store it."""
    store = Store(spark, out_dir)
    intake.collect(store, InputTables(spark, data_dir).raw_crashes, policy)
    return (
        store[tables.SUBMISSIONS]
        .read()
        .select("receipt_id", "crash_id", "is_new", "accept_percent", "decision")
    )


def move_raw_crashes(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Load valid, deduplicated crashes into the main store from the input table or a folder of ID.json/ID.dump files."""
    store = Store(spark, out_dir)
    with scratch_scope():
        # Materialize because the job scans its input several times and opening many small files is expensive.
        file_crashes = files_dir and materialize(
            files.read_raw_crash_files(spark, files_dir)
        )
        intake.move_to_main_store(
            store,
            file_crashes if files_dir else InputTables(spark, data_dir).raw_crashes,
        )
    stored_crashes = store[tables.MAIN_STORE].read()
    return stored_crashes.select(
        "uuid", "receipt_id", "store", "submitted_at", "meta_json", "dump_bytes"
    )


def resubmit_fallback_crashes(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load primary submissions into the main store, then merge in those left in the fallback and orphan stores."""
    store = Store(spark, out_dir)
    raw_crashes = InputTables(spark, data_dir).raw_crashes
    intake.move_to_main_store(
        store, raw_crashes.where("store = 'primary'"), replace_beaten=False
    )
    return intake.resubmit_fallback_and_orphans(store, raw_crashes)


def load_processed_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Load archived crash documents from the input table or a directory tree, quarantining invalid ones."""
    archived_files = (
        files.read_processed_files(spark, files_dir)
        if files_dir
        else InputTables(spark, data_dir).processed_files
    )
    return intake.load_archive(Store(spark, out_dir), archived_files).select(
        "file_path",
        "status",
        "uuid",
        "report_date",
        "product",
        "version",
        "signature",
        "os_name",
        F.array_size("addons").alias("addon_count"),
        "module_count",
    )


def lookup_crashes(
    spark: SparkSession,
    data_dir: str,
    *,
    crash_ids: Sequence[str] = (),
    parts: Sequence[str] = ("metadata",),
) -> DataFrame:
    """Look up crashes by ID (default: all IDs in the job log) and mark each as processed, pending or missing.

    Passing `crash_ids` avoids a full scan of a store: only the matching date partitions and row groups are read.
    """
    data = InputTables(spark, data_dir)
    if not crash_ids:
        return submissions.look_up_crashes(
            data.processor_jobs.select("uuid"), data.reports, data.raw_crashes, parts
        )

    def read_by_ids(spec: TableSpec, uuids: DataFrame) -> DataFrame:
        table = Store(spark, data_dir)[spec]
        return push_down_key_filter(
            (
                table.read_days(table.days_holding(uuids))
                if table.exists()
                else getattr(data, spec.name)
            ),
            uuids,
        )

    ids = create_string_df(spark, "uuid", crash_ids)
    raw_crashes = read_by_ids(
        tables.MAIN_STORE, ids.select(F.explode(id_variants("uuid")).alias("uuid"))
    )
    return submissions.look_up_crashes(
        ids, read_by_ids(tables.REPORTS, ids), raw_crashes, parts
    )


def sample_raw_crashes(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    first_day: date = date(2024, 3, 11),
    last_day: date = date(2024, 3, 24),
    size: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Write a reproducible uniform sample of raw crashes, including dumps, as an input folder named `sample`."""
    path = table_path(Store(spark, out_dir).folder("sample"), "raw_crashes")
    sample = submissions.sample_crashes(
        InputTables(spark, data_dir).raw_crashes, Days(first_day, last_day), size, seed
    )
    sample.write.parquet(path, "overwrite")
    return spark.read.parquet(path).select(
        "uuid", "receipt_id", "submitted_at", "meta_json", "dump_bytes"
    )
