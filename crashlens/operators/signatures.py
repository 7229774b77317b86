"""Per-signature aggregates: first-seen times, affected builds and platforms."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.platforms import (
    PLATFORM_COUNT_COLUMNS,
    REPORTED_OS_NAMES,
    dominant_platform,
    platform_counts,
)
from crashlens.functions.ratios import ratio_or_zero
from crashlens.functions.text import null_to_empty, parse_unsigned_int
from crashlens.functions.times import day_start, utc_day
from crashlens.functions.versions import version_key
from crashlens.operators.bugs import bug_ids_by_signature
from crashlens.operators.matching import with_feed_version, with_manual_version
from crashlens.plans.joins import broadcast_if_small, with_group_aggregates


def get_first_seen_by_build(reports: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each signature's earliest report time per manually maintained version, OS and build."""
    valid_reports = reports.where(
        "signature IS NOT NULL AND os_name IS NOT NULL AND build IS NOT NULL"
    )
    return (
        with_manual_version(valid_reports, catalog)
        .groupBy("signature", "product_version_id", "os_name", "build")
        .agg(F.min("date_processed").alias("first_report"))
    )


def roll_up_first_builds(first_seen: DataFrame) -> DataFrame:
    """Roll up `get_first_seen_by_build` output to the earliest report and lowest numeric build per version and OS."""
    return first_seen.groupBy("signature", "product_version_id", "os_name").agg(
        F.min("first_report").alias("first_report"),
        F.min(parse_unsigned_int(F.col("build"))).alias("first_build"),
        F.count("*").alias("build_count"),
    )


def get_first_seen_by_version(reports: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each signature's earliest report time and lowest numeric build per feed version."""
    return (
        with_feed_version(reports, catalog)
        .groupBy(null_to_empty("signature").alias("signature"), "product_version_id")
        .agg(
            F.min("date_processed").alias("first_report"),
            F.min(parse_unsigned_int(F.col("build"))).alias("first_build"),
        )
    )


def get_first_seen_from_counts(signature_counts: DataFrame) -> DataFrame:
    """Approximate `get_first_seen_by_version` from daily signature counts, at day granularity and with null builds."""
    return signature_counts.groupBy("signature", "product_version_id").agg(
        day_start(F.min("report_date")).alias("first_report"),
        F.lit(None).cast("bigint").alias("first_build"),
    )


def signature_catalog(first_seen: DataFrame, catalog: DataFrame) -> DataFrame:
    """Roll up `get_first_seen_by_version` output per signature and product, listing versions in release order."""
    release_window = Window.partitionBy("product_name").orderBy(
        version_key(F.col("release_version")),
        F.asc_nulls_last("beta_number"),
        "version_string",
    )
    versions = catalog.select(
        "product_version_id",
        "product_name",
        "version_string",
        F.row_number().over(release_window).alias("place"),
    )
    sorted_versions = F.sort_array(F.collect_list(F.struct("place", "version_string")))[
        "version_string"
    ]
    signature_window = Window.partitionBy("signature")
    return (
        first_seen.join(broadcast_if_small(versions), "product_version_id")
        .repartition("signature")
        .groupBy("signature", "product_name")
        .agg(
            F.min("first_report").alias("first_report"),
            F.min("first_build").alias("first_build"),
            F.array_distinct(sorted_versions).alias("version_list"),
        )
        .select(
            "signature",
            "product_name",
            "first_report",
            F.size("version_list").alias("version_count"),
            "version_list",
            F.min("first_report").over(signature_window).alias("overall_first_report"),
            F.min("first_build").over(signature_window).alias("first_build"),
        )
    )


def with_bug_ids(df: DataFrame, bug_links: DataFrame) -> DataFrame:
    """Add `bug_count` and `bug_ids` for each row's signature."""
    bug_ids = F.coalesce("bug_ids", F.array())
    joined = df.join(bug_ids_by_signature(bug_links), "signature", "left")
    return joined.select(
        *df.columns, F.size(bug_ids).alias("bug_count"), bug_ids.alias("bug_ids")
    )


def compute_build_frequency(reports: DataFrame) -> DataFrame:
    """Compute each signature's share of a product's crashes per build day, overall and per platform."""
    build_keys = ["product", "build_day"]
    counts = (
        reports.where("build_date IS NOT NULL")
        .groupBy("product", utc_day("build_date").alias("build_day"), "signature")
        .agg(F.count("*").alias("crash_count"), *platform_counts())
    )
    totals = {
        "total_count": F.sum("crash_count"),
        **{f"all_{name}": F.sum(name) for name in PLATFORM_COUNT_COLUMNS},
    }
    frequencies = (
        ratio_or_zero(F.col(f"{prefix}_count"), F.col(f"all_{prefix}_count")).alias(
            f"{prefix}_frequency"
        )
        for prefix in REPORTED_OS_NAMES
    )
    return (
        with_group_aggregates(counts, build_keys, "signature", totals)
        .where("signature IS NOT NULL")
        .withColumn("frequency", F.col("crash_count") / F.col("total_count"))
        .select(
            *build_keys,
            "signature",
            "crash_count",
            "total_count",
            "frequency",
            *PLATFORM_COUNT_COLUMNS,
            *frequencies,
        )
    )


def build_signature_profiles(reports: DataFrame) -> DataFrame:
    """Return each signature's platform counts, dominant OS and the product version with the most reports."""
    version_counts = reports.groupBy("signature", "product", "version").agg(
        F.count("*").alias("reports"), *platform_counts()
    )
    profiles = version_counts.groupBy("signature").agg(
        F.sum("reports").alias("crash_count"),
        *(F.sum(name).alias(name) for name in PLATFORM_COUNT_COLUMNS),
        F.min(F.struct(-F.col("reports"), "product", "version", "reports")).alias(
            "top"
        ),
    )
    return profiles.select(
        "signature",
        "crash_count",
        *PLATFORM_COUNT_COLUMNS,
        F.when(
            F.greatest(*PLATFORM_COUNT_COLUMNS) > 0,
            dominant_platform(REPORTED_OS_NAMES),
        ).alias("dominant_os"),
        F.col("top.product").alias("top_product"),
        F.col("top.version").alias("top_version"),
        F.col("top.reports").alias("top_version_count"),
    )
