"""Match reports to the release catalog.

Catalog rows have two origins. 'feed' rows are derived from release builds and distinguish individual betas; 'manual'
rows are the older, manually maintained list of client-reported versions. Each match is a single equi-join with the
catalog.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.platforms import channel, os_family
from crashlens.functions.text import parse_unsigned_int
from crashlens.operators.reports import with_report_date
from crashlens.plans.joins import broadcast_if_small
from crashlens.plans.ranking import deduplicate_by_key

_FEED_JOIN_KEY = ["_product", "_version", "_is_beta", "_build"]


def with_feed_version(
    reports: DataFrame, catalog: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the canonical `channel` and the id, names and dates of the matching feed version.

    Betas report the version number of their release, so beta reports must also match on build id.
    """
    candidates = catalog.where("origin = 'feed' AND build_type IS NOT NULL").selectExpr(
        "product_version_id",
        "product_name",
        "version_string",
        "start_date",
        "end_date",
        "lower(product_name) AS _product",
        "lower(release_version) AS _version",
        "build_type = 'Beta' AS _is_beta",
        "explode(if(build_type = 'Beta', builds.build_id, array(0L))) AS _build",
    )
    is_beta = F.col("channel") == "Beta"
    keyed_reports = reports.withColumn(
        "channel", channel(F.col("release_channel"))
    ).withColumns(
        {
            "_product": F.lower("product"),
            "_version": F.lower("version"),
            "_is_beta": is_beta,
            "_build": F.when(is_beta, parse_unsigned_int(F.col("build"))).otherwise(0),
        }
    )
    feed_versions = deduplicate_by_key(
        candidates, _FEED_JOIN_KEY, ["product_version_id"]
    )
    return keyed_reports.join(
        broadcast_if_small(feed_versions), _FEED_JOIN_KEY, how
    ).drop(*_FEED_JOIN_KEY)


def resolve_versions(reports: DataFrame, catalog: DataFrame) -> DataFrame:
    """Inner-join reports to their feed version and add `report_date`, `channel` and `os_family`."""
    family = os_family(F.col("os_name"), default=F.col("os_name"))
    return with_feed_version(with_report_date(reports), catalog).withColumn(
        "os_family", family
    )


def get_manual_versions(catalog: DataFrame) -> DataFrame:
    """Return the manual versions, with columns renamed to match the report schema."""
    return catalog.where("origin = 'manual'").selectExpr(
        "product_name AS product",
        "version_string AS version",
        "product_version_id",
        "start_date",
        "end_date",
        "ignored",
    )


def with_manual_version(reports: DataFrame, catalog: DataFrame) -> DataFrame:
    """Inner-join reports to the manual versions on exact product and version."""
    return with_report_date(reports).join(
        broadcast_if_small(get_manual_versions(catalog)), ["product", "version"]
    )


def is_within_version_dates() -> Column:
    return F.expr("report_date BETWEEN start_date AND end_date")


def filter_visible_reports(reports: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the reports submitted within their manual version's date range, excluding ignored versions."""
    return with_manual_version(reports, catalog).where(
        ~F.col("ignored") & is_within_version_dates()
    )


def with_branch(reports: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the `branch` of each report's manual version, or null if there is none."""
    branches = (
        catalog.where("origin = 'manual'")
        .groupBy(
            F.col("product_name").alias("product"),
            F.col("version_string").alias("version"),
        )
        .agg(F.min_by("branch", "product_version_id").alias("branch"))
    )
    return reports.join(broadcast_if_small(branches), ["product", "version"], "left")
