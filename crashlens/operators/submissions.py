"""Validate, parse and deduplicate raw submissions into one row per crash id."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.crash_ids import strip_id_prefix, id_date, valid_id
from crashlens.functions.json_objects import parse_object
from crashlens.functions.times import Days, day_start, parse_utc, utc_day
from crashlens.plans.joins import join_lookup
from crashlens.plans.projection import union_all, with_once
from crashlens.plans.ranking import deduplicate_by_key

# The submission form fields that the jobs read.
FORM_FIELDS = (
    "ProductName",
    "Version",
    "BuildID",
    "ReleaseChannel",
    "Distributor",
    "Distributor_version",
    "submitted_timestamp",
    "timestamp",
    "CrashTime",
    "StartupTime",
    "InstallTime",
    "SecondsSinceLastCrash",
    "URL",
    "Email",
    "Comments",
    "Notes",
    "EMCheckCompatibility",
    "Add-ons",
    "HangID",
    "ProcessType",
    "PluginFilename",
    "PluginName",
    "PluginVersion",
)
SECONDARY_STORES = ("fallback", "orphan")
LOOKUP_PARTS = ("metadata", "dump", "processed")


def form_field(name: str) -> Column:
    return F.col(f"form.`{name}`")


def parse_submitted_timestamp() -> Column:
    return parse_utc(
        form_field("submitted_timestamp"), r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?"
    )


def dedup_order() -> list[Column]:
    """Return the sort order for duplicates of a crash: primary store first, then earliest receipt."""
    return [F.col("store") != "primary", F.col("receipt_id")]


def dedup_sort_key() -> Column:
    """Return `dedup_order` as a single struct. The duplicate with the lowest value is preferred."""
    return F.struct(
        *(
            sort_col.alias(f"rank{index}")
            for index, sort_col in enumerate(dedup_order())
        )
    )


def with_dedup_sort_keys(submissions_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Add each row's sort key as `standing`, and the lowest stored sort key for its crash, if any, as `rival`."""
    stored_keys_df = stored_df.groupBy("uuid").agg(
        F.min(dedup_sort_key()).alias("rival")
    )
    return submissions_df.withColumn("standing", dedup_sort_key()).join(
        stored_keys_df, "uuid", "left"
    )


def _with_dump_bytes(raw_df: DataFrame) -> DataFrame:
    """Add `dump_bytes` if missing. Computing it at the scan lets steps that only need the size prune `dump`."""
    return (
        raw_df
        if "dump_bytes" in raw_df.columns
        else raw_df.withColumn("dump_bytes", F.octet_length("dump").cast("bigint"))
    )


def validate_submissions(
    raw_df: DataFrame, fields: Iterable[str] = FORM_FIELDS
) -> DataFrame:
    """Add `crash_id`, `submitted_at`, `dump_bytes`, a `form` struct of the given fields, and `problem` (null if valid)."""
    form = parse_object(
        F.col("meta_json"), dict.fromkeys(("submitted_timestamp", *fields))
    )
    return with_once(
        _with_dump_bytes(raw_df), crash_id=valid_id("uuid"), form=form
    ).withColumns(
        {
            "submitted_at": F.coalesce(
                parse_submitted_timestamp(), day_start(id_date("crash_id"))
            ),
            "problem": F.when(F.isnull("form"), "unreadable form").when(
                F.isnull("crash_id"), "invalid crash id"
            ),
        }
    )


def filter_valid_submissions(validated_df: DataFrame) -> DataFrame:
    """Return the valid rows from `validate_submissions`, with the unprefixed crash id as `uuid`."""
    return (
        validated_df.where("problem IS NULL")
        .drop("uuid", "problem")
        .withColumnRenamed("crash_id", "uuid")
    )


def deduplicate_submissions(valid_df: DataFrame) -> DataFrame:
    return deduplicate_by_key(valid_df, ["uuid"], dedup_order())


def get_deduplicated_crashes(
    raw_df: DataFrame, fields: Iterable[str] = FORM_FIELDS
) -> DataFrame:
    """Return the preferred valid submission for each crash. Fewer form `fields` reduce parsing and shuffle cost."""
    return deduplicate_submissions(
        filter_valid_submissions(validate_submissions(raw_df, fields))
    )


def filter_submissions_by_id(raw_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Filter raw submissions to the given `uuid` values before any form is parsed."""
    keyed_df = _with_dump_bytes(raw_df).withColumn("_id", strip_id_prefix("uuid"))
    lookup_df = ids_df.selectExpr("uuid AS _id").distinct()
    return join_lookup(keyed_df, lookup_df, ["_id"], "receipt_id", "left_semi").drop(
        "_id"
    )


def classify_resubmissions(
    resubmissions_df: DataFrame, main_store_df: DataFrame
) -> DataFrame:
    """Classify each validated, distinct receipt as 'invalid', 'present', 'added' (to be inserted) or 'repeat'."""
    valid_df = resubmissions_df.where("problem IS NULL")
    existing_df = main_store_df.selectExpr("uuid AS crash_id", "true AS present")
    first_receipts_df = valid_df.groupBy("crash_id").agg(
        F.min("receipt_id").alias("receipt_id")
    )
    outcomes_df = (
        valid_df.join(existing_df, "crash_id", "left")
        .join(
            first_receipts_df.selectExpr("receipt_id", "true AS is_first"),
            "receipt_id",
            "left",
        )
        .withColumn(
            "outcome",
            F.when(F.col("present"), "present")
            .when(F.col("is_first"), "added")
            .otherwise("repeat"),
        )
        .select("receipt_id", "store", "crash_id", "outcome")
    )
    invalid_df = resubmissions_df.where("problem IS NOT NULL").selectExpr(
        "receipt_id", "store", "'invalid' AS outcome"
    )
    return union_all(outcomes_df, invalid_df)


def sample_crashes(
    raw_df: DataFrame, days: Days, size: int, seed: int = 0
) -> DataFrame:
    """Return a uniform, deterministic sample of crashes submitted on `days`. Only sampled crashes' dumps are read."""
    population_df = get_deduplicated_crashes(raw_df, fields=()).where(
        days.cover(utc_day("submitted_at"))
    )
    sampled_ids_df = (
        population_df.select("uuid")
        .orderBy(F.md5(F.concat_ws(":", F.lit(seed), "uuid")), "uuid")
        .limit(size)
    )
    return get_deduplicated_crashes(
        filter_submissions_by_id(raw_df, sampled_ids_df), fields=()
    ).drop("form")


def look_up_crashes(
    ids_df: DataFrame,
    reports_df: DataFrame,
    raw_df: DataFrame,
    parts: Sequence[str] = ("metadata",),
) -> DataFrame:
    """Return the status of each `uuid` ('processed', 'pending' or 'missing') along with the requested parts.

    Valid parts are 'metadata' (as `meta_json`), 'dump' and 'processed' (the report, as the struct `report`).
    """
    if unknown_parts := set(parts) - set(LOOKUP_PARTS):
        raise ValueError(
            f"unknown parts {sorted(unknown_parts)}; choose from {LOOKUP_PARTS}"
        )
    crashes_df = get_deduplicated_crashes(
        filter_submissions_by_id(raw_df, ids_df), fields=()
    )
    crashes_df = crashes_df.select("uuid", "store", "meta_json", "dump", "dump_bytes")
    processed_df = reports_df.join(ids_df, "uuid", "left_semi").select(
        "uuid",
        "signature",
        "date_processed",
        F.struct(*reports_df.columns).alias("report"),
    )
    status = F.when(F.isnotnull("date_processed"), "processed").when(
        F.isnotnull("store"), "pending"
    )
    joined_df = (
        ids_df.select("uuid")
        .distinct()
        .join(crashes_df, "uuid", "left")
        .join(processed_df, "uuid", "left")
    )
    column_by_part = dict(
        zip(LOOKUP_PARTS, ("meta_json", "dump", "report"), strict=True)
    )
    return joined_df.select(
        "uuid", status.otherwise("missing").alias("status"), *joined_df.columns[1:]
    ).drop(*(column for part, column in column_by_part.items() if part not in parts))
