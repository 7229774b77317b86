"""Filter crash reports by submission time."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.text import any_of
from crashlens.functions.times import (
    DAY,
    MICROSECOND,
    Days,
    as_utc,
    merge_day_ranges,
    utc_day,
)

PRIVATE_COLUMNS = ("url", "email", "user_id")


def with_report_date(reports: DataFrame) -> DataFrame:
    """Add `report_date`, the UTC submission date, unless the table already has this partition column."""
    return (
        reports
        if "report_date" in reports.columns
        else reports.withColumn("report_date", utc_day("date_processed"))
    )


def filter_submitted_between(
    reports: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Return reports submitted from `start` to `end` inclusive, pruning `report_date` partitions if present."""
    start = start and as_utc(start)
    end = end and as_utc(end)
    if start and end and start > end:
        return reports.limit(0)
    if "report_date" in reports.columns:
        reports = reports.where(
            Days(start and start.date(), end and end.date()).cover(F.col("report_date"))
        )
    if start:
        reports = reports.where(F.col("date_processed") >= start)
    return reports.where(F.col("date_processed") <= end) if end else reports


def filter_submitted_on(reports: DataFrame, date_range: Days) -> DataFrame:
    """Return reports submitted within the date range, with a `report_date` column."""
    end = date_range.last and as_utc(date_range.last + DAY) - MICROSECOND
    return with_report_date(
        filter_submitted_between(
            reports, date_range.first and as_utc(date_range.first), end
        )
    )


def filter_submitted_in_ranges(
    reports: DataFrame, date_ranges: Iterable[Days]
) -> DataFrame:
    """Return reports submitted in any of the inclusive date ranges, pruning the partitions between them."""
    date_ranges = merge_day_ranges(date_ranges)
    if "report_date" in reports.columns:
        reports = reports.where(
            any_of(days.cover(F.col("report_date")) for days in date_ranges)
        )
    time_ranges = (
        (as_utc(days.first), as_utc(days.last + DAY) - MICROSECOND)
        for days in date_ranges
    )
    return reports.where(
        any_of(F.col("date_processed").between(*bounds) for bounds in time_ranges)
    )


def override_submission_time(reports: DataFrame, timestamp: Column) -> DataFrame:
    """Replace the submission time with another timestamp, such as the client's or a timezone-corrected one."""
    return reports.drop("report_date").withColumn("date_processed", timestamp)
