"""Denormalized reporting tables: daily extracts, top crasher tables and triage sheets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from crashlens.functions.platforms import PLATFORM_COUNT_COLUMNS, normalize_os_columns
from crashlens.functions.ratios import fraction_sort_key
from crashlens.functions.text import null_to_empty, replace_all, strip
from crashlens.functions.times import format_compact_timestamp
from crashlens.operators import bugs, correlations
from crashlens.operators.matching import resolve_versions, with_branch
from crashlens.operators.reports import with_report_date
from crashlens.plans.joins import join_lookup
from crashlens.plans.ranking import deduplicate_by_key

# Columns of the daily crash extract, in output order.
EXTRACT_COLUMNS = (
    "signature",
    "url",
    "uuid_url",
    "client_crash_date",
    "date_processed",
    "last_crash",
    "product",
    "version",
    "build",
    "branch",
    "os_name",
    "os_version",
    "cpu_info",
    "address",
    "bug_list",
    "user_comments",
    "uptime_seconds",
    "email",
    "adu_count",
    "topmost_filenames",
    "addons_checked",
    "flash_version",
    "hangid",
    "reason",
    "process_type",
    "app_notes",
    "install_age",
    "duplicate_of",
    "release_channel",
)

_USER_COUNT_KEY = ["report_date", "product", "version", "os_short", "os_version"]


def _with_user_count_key(reports: DataFrame) -> DataFrame:
    return with_report_date(reports).withColumn(
        "os_short", F.substring("os_name", 1, 3)
    )


def count_active_users_for_reports(reports: DataFrame, raw_adu: DataFrame) -> DataFrame:
    """Sum `adu_count` for each date, product version and OS in `reports`, using the following day's ADU data.

    The feed's OS version is matched as a substring of the report's, so both sides are reduced to distinct keys first.
    """
    usage = raw_adu.groupBy(
        F.date_sub("adu_date", 1).alias("report_date"),
        F.col("product_name").alias("product"),
        F.col("product_version").alias("version"),
        F.substring("product_os_platform", 1, 3).alias("os_short"),
        "product_os_version",
    ).agg(F.sum("adu_count").alias("adu_count"))
    return (
        _with_user_count_key(reports)
        .select(*_USER_COUNT_KEY)
        .distinct()
        .join(usage, _USER_COUNT_KEY[:-1])
        .where(F.contains("os_version", "product_os_version"))
        .groupBy(*_USER_COUNT_KEY)
        .agg(F.sum("adu_count").alias("adu_count"))
    )


def _flatten_whitespace(column: str) -> Column:
    flattened = replace_all(strip(column), {"\r": "", "\n": " | "})
    return F.when(F.col(column).rlike(r"[\t-\r]"), flattened).otherwise(F.trim(column))


def build_daily_extract(
    reports: DataFrame,
    catalog: DataFrame,
    bug_ids: DataFrame,
    user_counts: DataFrame,
    duplicates: DataFrame,
    report_url: str,
) -> DataFrame:
    """Build the private extract: `EXTRACT_COLUMNS`, plus `report_date` and `submitted_at` to partition and sort by.

    Takes the outputs of `bug_ids_by_signature`, `count_active_users_for_reports` and `find_duplicates`.
    """
    bug_lists = bug_ids.select(
        "signature",
        F.concat_ws(",", F.col("bug_ids").cast("array<string>")).alias("bug_list"),
    )
    # Join the skewed keys on a narrow projection, so the wide report rows are shuffled at most once, by `report_id`.
    narrow = _with_user_count_key(reports).select(
        "report_id", "uuid", "signature", *_USER_COUNT_KEY
    )
    narrow = join_lookup(narrow, bug_lists, ["signature"], "report_id", "left")
    narrow = join_lookup(
        narrow, user_counts, _USER_COUNT_KEY, "report_id", "left"
    ).join(duplicates, "uuid", "left")
    enrichments = narrow.select("report_id", "bug_list", "adu_count", "duplicate_of")
    enriched = with_branch(with_report_date(reports), catalog).join(
        enrichments, "report_id"
    )
    addons_checked = F.col("addons_checked")
    formatted = enriched.withColumns(
        {
            "submitted_at": F.col("date_processed"),
            "uuid_url": F.concat(F.lit(report_url), "uuid"),
            "client_crash_date": format_compact_timestamp("client_crash_date"),
            "date_processed": format_compact_timestamp("date_processed"),
            "last_crash": F.col("last_crash").try_cast("int"),
            "uptime_seconds": F.col("uptime").try_cast("int"),
            "install_age": F.col("install_age").try_cast("int"),
            "os_version": normalize_os_columns()["os_version"],
            "cpu_info": F.concat("cpu_name", F.lit(" | "), "cpu_info"),
            "bug_list": null_to_empty("bug_list"),
            "user_comments": F.replace("user_comments", F.lit("\t"), F.lit(" ")),
            "email": F.when(F.col("email").contains("@"), "yes").otherwise(""),
            "addons_checked": F.when(addons_checked, "checked")
            .when(~addons_checked, "not")
            .otherwise("[unknown]"),
        }
    ).select(*EXTRACT_COLUMNS, "report_date", "submitted_at")
    string_columns = [
        field.name
        for field in formatted.schema
        if isinstance(field.dataType, StringType)
    ]
    return formatted.withColumns(
        {name: _flatten_whitespace(name) for name in string_columns}
    )


def build_public_extract(extract: DataFrame) -> DataFrame:
    """Redact the URL and email from the extract. User comments are retained, so the result is not anonymized."""
    return extract.withColumns({"url": F.lit("URL (removed)"), "email": F.lit("")})


def build_top_crasher_table(
    trends: DataFrame, signature_catalog: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Join top crasher trends to each signature's affected versions, and sanitize signatures for unquoted CSV."""
    return (
        trends.join(
            catalog.select("product_version_id", "product_name"), "product_version_id"
        )
        .join(signature_catalog, ["signature", "product_name"], "left")
        .select(
            "product_version_id",
            "current_rank",
            F.coalesce(F.col("rank_change").cast("string"), F.lit("new")).alias(
                "rank_change"
            ),
            "current_share",
            "previous_share",
            replace_all(F.col("signature"), {",": " ", '"': "&quot;"}).alias(
                "signature"
            ),
            "crash_count",
            *PLATFORM_COUNT_COLUMNS,
            "version_count",
            F.array_join("version_list", "; ").alias("versions"),
        )
    )


def count_daily_duplicates(
    reports: DataFrame, catalog: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Count duplicate reports, excluding the originals, per day, feed version and signature."""
    duplicate_reports = reports.join(
        duplicates.where("uuid != duplicate_of"), "uuid", "left_semi"
    )
    return (
        resolve_versions(duplicate_reports, catalog)
        .groupBy(
            "product_version_id",
            null_to_empty("signature").alias("signature"),
            "report_date",
        )
        .agg(F.count("*").alias("duplicates"))
    )


def _get_top_suspect_modules(suspects: DataFrame) -> DataFrame:
    """Return the module with the largest correlation gap per version and signature, across crash reasons and OSes."""
    modules = suspects.where("kind = 'module'").select(
        F.col("product").alias("product_name"),
        F.col("version").alias("release_version"),
        correlations.split_crash_group(F.col("crash_group"))[0].alias("signature"),
        F.col("item").alias("suspect_module"),
        fraction_sort_key(*correlations.gap_fraction()).alias("gap"),
    )
    return deduplicate_by_key(
        modules,
        ["product_name", "release_version", "signature"],
        [F.desc("gap"), "suspect_module"],
    )


def build_triage_sheet(
    trends: DataFrame,
    period_days: int,
    catalog: DataFrame,
    duplicate_counts: DataFrame,
    bug_links: DataFrame,
    suspects: DataFrame,
) -> DataFrame:
    """Enrich top crashers with duplicate counts, open and closed bug counts, and the top suspect module."""
    trend_columns = [
        "product_version_id",
        "signature",
        "current_rank",
        "crash_count",
        "trend",
    ]
    in_period = F.datediff("period_end", "report_date").between(0, period_days - 1)
    bug_counts = (
        bugs.with_open_flag(bug_links)
        .groupBy("signature")
        .agg(
            F.count_if("is_open").alias("open_bugs"),
            F.count_if(~F.col("is_open")).alias("closed_bugs"),
        )
    )
    return (
        trends.join(duplicate_counts, ["product_version_id", "signature"], "left")
        .groupBy(*trend_columns)
        .agg(F.sum(F.when(in_period, F.col("duplicates"))).alias("duplicate_count"))
        .join(bug_counts, "signature", "left")
        .join(
            catalog.select("product_version_id", "product_name", "release_version"),
            "product_version_id",
        )
        .join(
            _get_top_suspect_modules(suspects),
            ["product_name", "release_version", "signature"],
            "left",
        )
        .select(
            *trend_columns,
            "duplicate_count",
            "open_bugs",
            "closed_bugs",
            "suspect_module",
        )
        .fillna(0)
    )
