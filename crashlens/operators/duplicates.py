"""Detect duplicate reports of the same crash from the same installation.

Within each one-hour sliding window, reports are grouped by `DUPLICATE_KEY_COLUMNS`, and the earliest crash is the
group's leader. Other members are compared only with the leader, so the cost stays linear even when a crash loop
produces a very large group.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.times import (
    EPOCH,
    MICROS_PER_SECOND,
    MICROSECOND,
    as_utc,
    period_number,
    period_start,
    steps_since_origin,
)
from crashlens.operators.reports import filter_submitted_between
from crashlens.plans.graphs import chain_roots
from crashlens.plans.joins import with_group_aggregates
from crashlens.plans.projection import with_once
from crashlens.plans.ranking import deduplicate_by_key
from crashlens.plans.scratch import materialize

WINDOW = timedelta(hours=1)
WINDOW_STEP = timedelta(minutes=30)
TOLERANCE_SECONDS = 60
# Columns that must match for two reports to be considered duplicates.
DUPLICATE_KEY_COLUMNS = (
    "product",
    "version",
    "build",
    "signature",
    "cpu_name",
    "cpu_info",
    "os_name",
    "os_version",
    "address",
    "topmost_filenames",
    "reason",
    "app_notes",
    "url",
)


def assign_to_windows(reports: DataFrame) -> DataFrame:
    """Return one narrow row per report and sliding window that contains it. Both window bounds are inclusive.

    The duplicate key columns are replaced with a SHA-256 hash to avoid shuffling their long strings.
    """
    first_end_index = steps_since_origin("date_processed", EPOCH, WINDOW_STEP)
    last_end_index = (
        period_number("date_processed", WINDOW_STEP) + WINDOW // WINDOW_STEP
    )
    hashed_reports = with_once(
        reports, looks=F.unhex(F.sha2(F.to_json(F.array(*DUPLICATE_KEY_COLUMNS)), 256))
    ).select(
        "uuid",
        "date_processed",
        "completed_datetime",
        "install_age",
        "uptime",
        "looks",
        F.unix_micros("client_crash_date").alias("crashed_at"),
    )
    windows = hashed_reports.withColumn(
        "window_end", F.explode(F.sequence(first_end_index, last_end_index))
    )
    return windows.withColumn(
        "window_end", period_start(F.col("window_end"), WINDOW_STEP)
    )


def _is_age_consistent(age_col: str) -> Column:
    """Check that an age grew by the time elapsed since the leader's crash, within tolerance. Null values pass."""
    age_delta = (
        F.col(age_col).cast("bigint") - F.col(f"leader.{age_col}")
    ) * MICROS_PER_SECOND
    crash_time_delta = F.col("crashed_at") - F.col("leader.crashed_at")
    return age_delta.isNull() | (
        F.abs(age_delta - crash_time_delta) <= TOLERANCE_SECONDS * MICROS_PER_SECOND
    )


def window_links(members: DataFrame) -> DataFrame:
    """Link each duplicate to its leader, and that leader to itself, per window. Also supports streaming DataFrames."""
    leader_candidate = F.struct(
        F.isnull("crashed_at"),
        "crashed_at",
        "uuid",
        "date_processed",
        "install_age",
        "uptime",
    )
    aggregates = {"leader": F.min(leader_candidate), "group_size": F.count("*")}
    grouped = with_group_aggregates(
        members,
        ["looks", "window_end"],
        "uuid",
        aggregates,
        having=F.col("group_size") > 1,
    )
    crashed_on_startup = F.col("uptime") < TOLERANCE_SECONDS
    duplicates = grouped.where(
        (F.col("uuid") != F.col("leader.uuid"))
        & _is_age_consistent("install_age")
        & (_is_age_consistent("uptime") | crashed_on_startup)
    )
    return duplicates.selectExpr(
        "window_end",
        "leader.uuid AS duplicate_of",
        "stack(2, uuid, date_processed, leader.uuid, leader.date_processed) AS (uuid, date_processed)",
    )


def get_earliest_links(links: DataFrame) -> DataFrame:
    earliest_links = deduplicate_by_key(links, ["uuid"], ["window_end", "duplicate_of"])
    return earliest_links.select("uuid", "duplicate_of", "date_processed")


def find_duplicates(
    reports: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Return `duplicate_of` for each report linked in a window whose end falls in (`start`, `end`].

    The range is half-open, so adjacent ranges never process the same window. If a report is linked in several
    windows, the earliest takes precedence.
    """
    members = assign_to_windows(
        filter_submitted_between(reports, start and as_utc(start) - WINDOW, end)
    )
    if start:
        members = members.where(F.col("window_end") > as_utc(start))
    if end:
        members = members.where(F.col("window_end") <= as_utc(end))
    # `members` is read twice, so materialize it to scan and hash the wide reports only once.
    return get_earliest_links(
        window_links(materialize(members.drop("completed_datetime")))
    )


def find_duplicates_in_range(
    reports: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Run `find_duplicates` over just the windows that can contain reports submitted from `start` to `end`."""
    return find_duplicates(reports, start - MICROSECOND, end + WINDOW)


def group_into_incidents(duplicates: DataFrame) -> DataFrame:
    """Resolve `duplicate_of` chains across windows to the root report of each crash loop, and add the incident size."""
    roots = chain_roots(duplicates.selectExpr("uuid AS node", "duplicate_of AS parent"))
    with_sizes = with_group_aggregates(
        roots, ["root"], "node", {"incident_size": F.count("*")}
    )
    return with_sizes.selectExpr(
        "node AS uuid", "root AS root_uuid", "int(hops) AS hops", "incident_size"
    )
