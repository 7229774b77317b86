"""Entry points for builds, the release catalog and the operating system dimensions."""

from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.jobs import catalog as catalog_jobs
from crashlens.operators import builds, catalog, dimensions, matching
from crashlens.plans.actions import run_concurrently
from crashlens.plans.scratch import materialize
from crashlens.queries import defaults
from crashlens.sources import tables
from crashlens.sources.inputs import InputTables
from crashlens.sources.store import Store


def scrape_nightly_builds(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Record new nightly builds and their changesets from fetched listings, and count the files that fail to parse."""
    store = Store(spark, out_dir)
    parsed_df = materialize(
        builds.parse_nightly_files(InputTables(spark, data_dir).build_files)
    )
    run_concurrently(
        spark,
        lambda: store[tables.NIGHTLY_BUILDS].append_new(
            builds.nightly_builds(parsed_df)
        ),
        lambda: store.save_counts("scrape_nightly_builds", parsed_df, F.col("problem")),
    )
    return store[tables.NIGHTLY_BUILDS].read()


def scrape_release_builds(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Record new release and beta builds, using the latest build in each candidate listing."""
    table = Store(spark, out_dir)[tables.RELEASE_BUILDS]
    table.append_new(builds.release_builds(InputTables(spark, data_dir).build_files))
    return table.read()


def recent_builds(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = defaults.AS_OF,
    period: timedelta = timedelta(days=7),
) -> DataFrame:
    """List each product's recently recorded nightly builds, newest first."""
    nightlies_df = builds.nightly_builds(
        builds.parse_nightly_files(InputTables(spark, data_dir).build_files)
    )
    return builds.get_recent_builds(nightlies_df, as_of, period)


def update_product_versions(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Add newly built releases and betas to the catalog, with their builds and visibility dates, and return them."""
    inputs = InputTables(spark, data_dir)
    releases_df = builds.release_builds(inputs.build_files)
    return catalog_jobs.add_feed_versions(
        Store(spark, out_dir), releases_df, inputs.lookups, inputs.product_versions
    ).select(
        "product_name",
        "version_string",
        "release_version",
        "build_type",
        "beta_number",
        "start_date",
        "end_date",
        catalog.build_ids().alias("build_ids"),
    )


def apply_catalog_changes(
    spark: SparkSession, data_dir: str, *, changes: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the Parquet table at `changes` into the catalog, and return the outcome of each change."""
    inputs = InputTables(spark, data_dir)
    store = Store(spark, out_dir)
    return catalog_jobs.apply_changes(
        store, spark.read.parquet(changes), inputs.lookups, inputs.product_versions
    )


def prune_final_betas(spark: SparkSession, data_dir: str, *, out_dir: str) -> DataFrame:
    """Delete final betas without builds from the stored catalog, along with their rows in the daily fact tables."""
    return catalog_jobs.prune_final_betas(
        Store(spark, out_dir), InputTables(spark, data_dir).product_versions
    )


def current_versions(
    spark: SparkSession, data_dir: str, *, day: date = defaults.LAST_DAY
) -> DataFrame:
    """Merge the feed with the manually maintained catalog, and flag the versions current or featured on `day`."""
    return catalog.with_current_version_flags(
        InputTables(spark, data_dir).product_versions, day
    ).select(
        "product_version_id",
        "origin",
        "product_name",
        "version_string",
        "throttle",
        "build_ids",
        "is_current",
        "is_featured",
    )


def discover_versions(
    spark: SparkSession, data_dir: str, *, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Find product versions that crashed in the last week but are missing from the catalog."""
    inputs = InputTables(spark, data_dir)
    return catalog.discover_versions(inputs.reports, inputs.product_versions, as_of)


def rank_versions(
    spark: SparkSession, data_dir: str, *, lowest: str = "4.0", highest: str = "11.0"
) -> DataFrame:
    """Rank each product's reported and catalogued versions in release order, and flag those within a range."""
    inputs = InputTables(spark, data_dir)
    catalog_versions_df = inputs.product_versions.select(
        "product_name", "version_string"
    )
    return catalog.rank_versions(
        inputs.reports.select("product", "version").union(catalog_versions_df),
        lowest,
        highest,
    )


def busiest_versions(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = defaults.AS_OF,
    size: int = 3,
    beta_picks: Mapping[str, int] = defaults.BETA_PICKS,
) -> DataFrame:
    """Select the versions with the most reports completed in the last 24 hours, for the correlation reports."""
    return catalog.get_top_versions(
        InputTables(spark, data_dir).reports, as_of, size, beta_picks
    )


def resolve_report_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each report's channel and OS and match it to a feed version, disambiguating betas by build."""
    inputs = InputTables(spark, data_dir)
    return matching.resolve_versions(inputs.reports, inputs.product_versions).select(
        "uuid",
        "report_date",
        "channel",
        "os_family",
        "product_version_id",
        "product_name",
        "version_string",
    )


def os_dimension(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Update the dimension table of operating systems and normalized versions seen in reports."""
    table = Store(spark, out_dir)[tables.OS_DIMENSION]
    table.append_new(dimensions.os_dimension(InputTables(spark, data_dir).reports))
    return table.read()


def os_versions(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Update the dimension table of OS families and their major and minor versions seen in reports."""
    table = Store(spark, out_dir)[tables.OS_VERSIONS]
    table.append_new(dimensions.os_versions(InputTables(spark, data_dir).reports))
    return table.read()
