"""Pair the browser and plugin reports of a hang by their shared `hangid`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.crash_ids import id_date
from crashlens.functions.times import (
    DAY,
    EPOCH,
    Days,
    period_number,
    steps_since_origin,
)
from crashlens.operators.reports import filter_submitted_in_ranges
from crashlens.plans.joins import join_salted


def _filter_hangs(reports: DataFrame) -> DataFrame:
    return reports.where("hangid != ''")


def _uuid_epoch_day() -> Column:
    return F.unix_date(id_date("uuid")).cast("bigint").alias("day")


def _candidate_epoch_days() -> Column:
    """Explode to each epoch day starting within one day of the submission, turning a range join into an equi-join."""
    first = steps_since_origin("date_processed", EPOCH, DAY) - 1
    last = period_number("date_processed", DAY) + 1
    return F.explode(F.sequence(first, last)).alias("day")


def hang_pairs(reports: DataFrame) -> DataFrame:
    """Pair each hang report with the other reports that share its `hangid`.

    A partner must have been submitted within one day of midnight on the date encoded in the report's `uuid`.
    """
    hangs = _filter_hangs(reports)
    keyed_hangs = hangs.select("uuid", "hangid", "process_type", _uuid_epoch_day())
    candidates = hangs.select(
        "hangid",
        F.col("uuid").alias("paired_uuid"),
        F.col("process_type").alias("paired_process_type"),
        _candidate_epoch_days(),
    )
    pairs = join_salted(keyed_hangs, candidates, ["hangid", "day"], "uuid").where(
        "uuid != paired_uuid"
    )
    return pairs.select(
        "uuid", "paired_uuid", "hangid", "process_type", "paired_process_type"
    )


def filter_partner_candidates(
    target_reports: DataFrame, reports: DataFrame
) -> DataFrame:
    """Filter `reports` to the submission dates that could contain a hang partner of `target_reports`."""
    days = (
        _filter_hangs(target_reports)
        .select(id_date("uuid").alias("day"))
        .dropna()
        .distinct()
        .collect()
    )
    return filter_submitted_in_ranges(
        reports, (Days(day - DAY, day + DAY) for (day,) in days)
    )


def find_hang_partners(target_reports: DataFrame, reports: DataFrame) -> DataFrame:
    """Return one `paired_uuid` per target hang's `report_id`, matching as `hang_pairs` does without building pairs."""
    uuid_bounds = (
        _filter_hangs(reports)
        .select("hangid", "uuid", _candidate_epoch_days())
        .groupBy("hangid", "day")
        .agg(F.min("uuid").alias("lowest"), F.max("uuid").alias("highest"))
    )
    target_hangs = _filter_hangs(target_reports).select(
        "report_id", "uuid", "hangid", _uuid_epoch_day()
    )
    partner_expr = "if(lowest < uuid, lowest, nullif(highest, uuid)) AS paired_uuid"
    return join_salted(target_hangs, uuid_bounds, ["hangid", "day"], "uuid").selectExpr(
        "report_id", partner_expr
    )


def count_hang_signature_pairs(reports: DataFrame) -> DataFrame:
    """Count report pairs and distinct hangs per product, browser signature, plugin signature and Flash version.

    Each side is pre-aggregated and the counts are multiplied, so the individual pairs are never materialized.
    """

    def count_rows(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy(*df.columns).agg(F.count("*").alias(count_col))

    hangs = _filter_hangs(reports)
    browsers = hangs.where("process_type IS NULL").select(
        "hangid",
        _uuid_epoch_day(),
        "product",
        F.col("signature").alias("browser_signature"),
    )
    plugins = hangs.where("process_type = 'plugin'").select(
        "hangid",
        _candidate_epoch_days(),
        F.col("signature").alias("plugin_signature"),
        "flash_version",
    )
    return (
        join_salted(
            count_rows(browsers, "browsers"),
            count_rows(plugins, "plugins"),
            ["hangid", "day"],
            "browser_signature",
        )
        .groupBy("product", "browser_signature", "plugin_signature", "flash_version")
        .agg(
            F.expr("sum(browsers * plugins)").alias("pair_count"),
            F.count_distinct("hangid").alias("hang_count"),
        )
    )
