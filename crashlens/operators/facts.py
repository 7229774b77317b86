"""Fact tables aggregated from crash reports and the active daily users (ADU) feed."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.platforms import (
    OS_FAMILIES,
    normalize_os_columns,
    is_development_channel,
    os_family,
    platform_counts,
)
from crashlens.functions.text import empty_to_null, null_to_empty, parse_unsigned_int
from crashlens.functions.times import DAY, period_number, period_start, utc_day
from crashlens.operators import matching
from crashlens.operators.reports import with_report_date
from crashlens.plans.joins import broadcast_if_small
from crashlens.plans.projection import union_all

SIGNATURE_WINDOW = timedelta(minutes=12)
# How long after a window ends to wait for late reports before treating it as complete.
LATE_ARRIVAL_DELAY = timedelta(hours=2)
WINDOW_KEY = ("window_end", "product_version_id", "signature", "os_name", "os_version")
OS_SHORT_NAMES = ("Win", "Mac", "Lin")
# Maps each crash kind in the daily counts to its case-sensitive code.
CRASH_CODES = {
    "crash": "C",
    "oopp": "P",
    "hang_unique": "H",
    "hang_browser": "c",
    "hang_plugin": "p",
    "content": "T",
}


def daily_signature_counts(reports: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count reports per day, feed version, signature, process type and channel."""
    return (
        matching.resolve_versions(reports, catalog)
        .groupBy(
            "report_date",
            "product_version_id",
            null_to_empty("signature").alias("signature"),
            F.coalesce(empty_to_null("process_type"), F.lit("Browser")).alias(
                "process_type"
            ),
            "channel",
        )
        .agg(
            F.count("*").alias("report_count"),
            *platform_counts("os_family", OS_FAMILIES),
            F.count("hangid").alias("hang_count"),
        )
    )


def _crash_code() -> Column:
    process_type = F.lower("process_type")
    is_hang = F.isnotnull("hangid")
    return (
        F.when(process_type == "content", CRASH_CODES["content"])
        .when((process_type == "plugin") & is_hang, CRASH_CODES["hang_plugin"])
        .when(process_type == "plugin", CRASH_CODES["oopp"])
        .when(process_type.isNull() & is_hang, CRASH_CODES["hang_browser"])
        .otherwise(CRASH_CODES["crash"])
    )


def _explode_visible_versions(reports: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per report and visible version (feed and manual), scanning the reports only once."""
    is_feed_visible = matching.is_within_version_dates() & ~is_development_channel(
        null_to_empty("release_channel")
    )
    with_feed = matching.with_feed_version(reports, catalog, how="left").select(
        *reports.columns,
        F.when(is_feed_visible, F.col("product_version_id")).alias("feed_id"),
        F.explode(F.lit(["feed", "manual"])).alias("origin"),
    )
    manual_versions = (
        matching.get_manual_versions(catalog)
        .where("NOT ignored")
        .withColumn("origin", F.lit("manual"))
    )
    manual_id = F.when(matching.is_within_version_dates(), F.col("product_version_id"))
    return (
        with_feed.join(
            broadcast_if_small(manual_versions),
            ["origin", "product", "version"],
            "left",
        )
        .withColumn(
            "product_version_id",
            F.when(F.col("origin") == "feed", F.col("feed_id")).otherwise(manual_id),
        )
        .where("product_version_id IS NOT NULL")
    )


def daily_crash_counts(reports: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count crashes by code per day, visible version and OS. Code H counts distinct hangs, not reports."""
    classified_reports = (
        with_report_date(reports)
        .withColumns(
            {
                "os_short": F.initcap(F.substring("os_name", 1, 3)),
                "crash_code": _crash_code(),
            }
        )
        .where(F.col("os_short").isin(*OS_SHORT_NAMES))
    )
    counts = {
        code: F.count_if(F.col("crash_code") == code) for code in CRASH_CODES.values()
    }
    counts[CRASH_CODES["hang_unique"]] = F.count_distinct("hangid")
    group_keys = ["report_date", "product_version_id", "os_short"]
    return (
        _explode_visible_versions(classified_reports, catalog)
        .groupBy(*group_keys)
        .agg(
            F.map_from_arrays(F.lit(list(counts)), F.array(*counts.values())).alias(
                "counts"
            )
        )
        .select(*group_keys, F.explode("counts").alias("crash_code", "crash_count"))
        .where("crash_count > 0")
    )


def _join_active_usage_days(raw_adu: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join each version to the ADU dates on which it is active. Binning by year makes the range join an equi-join."""
    date_ranges = catalog.withColumns(
        {
            "first": F.expr("if(origin = 'manual', start_date - 1, start_date)"),
            "last": F.expr("end_date + 1"),
        }
    )
    version_years = date_ranges.withColumn(
        "year", F.explode(F.sequence(F.year("first"), F.year("last")))
    )
    adu_dates = (
        raw_adu.select("adu_date").distinct().withColumn("year", F.year("adu_date"))
    )
    return adu_dates.join(broadcast_if_small(version_years), "year").where(
        "adu_date BETWEEN first AND last"
    )


def daily_active_users(raw_adu: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sum the ADU feed per day, active version and OS family.

    Feed releases match on channel, and feed betas on channel and build. An active release or manual version with no
    usage on a day gets a zero count, which distinguishes that day from one on which the ADU feed did not arrive.
    """
    usage = raw_adu.groupBy(
        "adu_date",
        F.lower("product_name").alias("product"),
        F.lower("product_version").alias("version"),
        F.lower("build_channel").alias("channel"),
        parse_unsigned_int(F.col("build")).alias("build_id"),
        os_family(F.col("product_os_platform"), default="Unknown").alias("os_family"),
    ).agg(F.sum("adu_count").alias("users"))
    versions = catalog.withColumns(
        {"product": F.lower("product_name"), "version": F.lower("release_version")}
    )
    is_manual = F.expr("origin = 'manual'")
    is_release = F.expr("origin = 'feed' AND build_type = 'Release'")
    is_beta_match = F.expr(
        "origin = 'feed' AND build_type = 'Beta' AND channel = 'beta' AND os_family != 'Unknown'"
        " AND array_contains(builds.build_id, build_id)"
    )
    matched_usage = (
        usage.join(broadcast_if_small(versions), ["product", "version"])
        .where(
            is_manual | (is_release & (F.col("channel") == "release")) | is_beta_match
        )
        .groupBy("adu_date", "product_version_id", "os_family")
        .agg(F.sum("users").alias("user_count"))
    )
    return (
        _join_active_usage_days(raw_adu, catalog)
        .join(matched_usage, ["adu_date", "product_version_id"], "left")
        .where(F.isnotnull("os_family") | is_manual | is_release)
        .select(*matched_usage.columns)
        .fillna({"os_family": "Unknown", "user_count": 0})
    )


def validate_window_size(size: timedelta) -> None:
    if size < timedelta(seconds=1) or size.microseconds or (DAY % size and size % DAY):
        raise ValueError(
            f"a window of {size} neither divides a day into whole seconds nor is whole days"
        )


def assign_report_windows(
    reports: DataFrame, catalog: DataFrame, size: timedelta = SIGNATURE_WINDOW
) -> DataFrame:
    """Return the visible reports with their tumbling window's `window_end` and normalized OS columns.

    Versions ending in 'pre' are rebuilt nightly, so their reports count only if the build is from the report date or
    the day before.
    """
    validate_window_size(size)
    build_dates = [
        F.date_format(F.date_sub("report_date", days_ago), "yyyyMMdd")
        for days_ago in (0, 1)
    ]
    is_eligible_build = ~F.col("version").endswith("pre") | F.substring(
        "build", 1, 8
    ).isin(*build_dates)
    window_end = period_start(period_number("date_processed", size) + 1, size)
    visible_reports = matching.filter_visible_reports(reports, catalog).where(
        is_eligible_build
    )
    return visible_reports.withColumns(
        {"window_end": window_end, **normalize_os_columns()}
    )


def window_start_date(size: timedelta) -> Column:
    """Return the UTC start date of the window that ends at `window_end`."""
    return utc_day(period_start(period_number("window_end", size) - 1, size))


def count_windows(windowed: DataFrame, size: timedelta = SIGNATURE_WINDOW) -> DataFrame:
    """Aggregate the output of `assign_report_windows` per window, version, signature and OS.

    `report_date` is the window's start date.
    """
    counts = windowed.groupBy(*WINDOW_KEY).agg(
        F.count("*").alias("crash_count"),
        F.zeroifnull(F.sum("uptime")).alias("uptime_sum"),
        F.count("hangid").alias("hang_count"),
        F.count_if(F.col("process_type") == "plugin").alias("plugin_count"),
    )
    return counts.withColumn("report_date", window_start_date(size))


def compute_time_before_failure(
    reports: DataFrame, catalog: DataFrame, max_age_days: int = 60
) -> DataFrame:
    """Compute the mean uptime before a crash per day, manual version and OS.

    Covers reports from a version's start date through `max_age_days` days later.
    """
    age_days = F.datediff("report_date", "start_date")
    return (
        matching.with_manual_version(reports, catalog)
        .where(~F.col("ignored") & age_days.between(0, max_age_days))
        .withColumns(normalize_os_columns())
        .groupBy("report_date", "product_version_id", "os_name", "os_version")
        .agg(
            F.count("*").alias("report_count"),
            F.zeroifnull(F.sum("uptime")).alias("uptime_sum"),
        )
        .withColumn("mean_uptime", F.col("uptime_sum") / F.col("report_count"))
    )


def summarize_days(
    signature_counts: DataFrame, crash_counts: DataFrame, active_users: DataFrame
) -> DataFrame:
    """Return per-day row counts and totals for the three daily fact tables, plus the number of new signatures."""

    def select_metrics(
        facts: DataFrame, date_col: str, rows_alias: str, measure: str, total_alias: str
    ) -> DataFrame:
        return facts.selectExpr(
            f"{date_col} AS summary_date",
            f"1 AS {rows_alias}",
            f"{measure} AS {total_alias}",
        )

    first_seen = signature_counts.groupBy("signature").agg(
        F.min("report_date").alias("summary_date")
    )
    metrics = union_all(
        select_metrics(
            signature_counts,
            "report_date",
            "signature_rows",
            "report_count",
            "report_total",
        ),
        select_metrics(
            crash_counts, "report_date", "crash_rows", "crash_count", "crash_total"
        ),
        select_metrics(
            active_users, "adu_date", "user_rows", "user_count", "user_total"
        ),
        first_seen.selectExpr("summary_date", "1 AS new_signatures"),
    )
    return metrics.groupBy("summary_date").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in metrics.columns[1:])
    )
