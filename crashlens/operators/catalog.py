"""Maintain the release catalog: known versions, their release order, and which ones are current."""

from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.times import DAY, MICROSECOND, as_utc, parse_date_prefix
from crashlens.functions.versions import major_minor, release_class, version_key
from crashlens.operators.reports import filter_submitted_between
from crashlens.plans.projection import union_all
from crashlens.plans.ranking import deduplicate_by_key, top_n_per_group
from crashlens.plans.running import with_row_numbers
from crashlens.plans.scratch import materialize

FINAL_BETA = 999
CATALOG_KEY = ["origin", "product_name", "version_string"]
# Feed-editable columns can be updated on any version; manual-editable columns only on manual versions.
FEED_EDITABLE_COLUMNS = ("start_date", "end_date", "featured", "throttle")
MANUAL_EDITABLE_COLUMNS = ("release_version", "build_type", "branch", "ignored")

_VISIBLE_DAYS = {"Release": 18 * 7, "Beta": 9 * 7}


def build_ids() -> Column:
    """Return a catalog row's distinct build IDs in ascending order."""
    return F.sort_array(
        F.array_distinct(F.array_compact(F.coalesce("builds.build_id", F.array())))
    )


def is_final_beta() -> Column:
    return (F.col("origin") == "feed") & F.col("beta_number").eqNullSafe(FINAL_BETA)


def is_empty_final_beta() -> Column:
    return is_final_beta() & (F.zeroifnull(F.array_size("builds")) == 0)


def validate_product(catalog: DataFrame, product: str) -> None:
    """Raise ValueError if the product is not in the catalog, so that a typo does not cause a silent no-op."""
    if catalog.where(F.col("product_name") == product).isEmpty():
        raise ValueError(f"the catalog has no product {product!r}")


def _assign_missing_ids(catalog: DataFrame) -> DataFrame:
    """Assign sequential IDs to rows without one, starting after the current maximum.

    An unpartitioned window is acceptable because the catalog has only one row per release.
    """
    id_window = Window.orderBy(F.asc_nulls_last("product_version_id"), *CATALOG_KEY)
    max_id = F.zeroifnull(F.max("product_version_id").over(id_window))
    next_id = max_id + F.count_if(F.isnull("product_version_id")).over(id_window)
    return catalog.withColumn(
        "product_version_id", F.coalesce("product_version_id", next_id)
    )


def _get_feed_products(lookups: DataFrame) -> DataFrame:
    """Map each download folder to its product and the first version maintained by the release feed."""
    return lookups.where("kind = 'product' AND title IS NOT NULL").select(
        F.col("entry").alias("folder"),
        F.col("title").alias("product_name"),
        major_minor(F.col("entry_version")).alias("feed_from"),
    )


def discover_versions(
    reports: DataFrame,
    catalog: DataFrame,
    as_of: datetime,
    period: timedelta = timedelta(days=7),
) -> DataFrame:
    """Find uncataloged versions with crashes in the `period` before `as_of`, inferring release class and branch."""
    recent_reports = filter_submitted_between(
        reports, as_utc(as_of) - period, as_utc(as_of) - MICROSECOND
    )
    known_versions = catalog.selectExpr(
        "product_name AS product",
        "explode(array(version_string, release_version)) AS version",
    )
    branches = (
        catalog.where("origin = 'manual'")
        .groupBy(F.col("product_name").alias("product"))
        .agg(F.max_by("branch", "product_version_id").alias("branch"))
    )
    return (
        recent_reports.groupBy("product", "version")
        .agg(F.count("*").alias("crash_count"))
        .join(known_versions, ["product", "version"], "left_anti")
        .withColumn("release_class", release_class(F.col("version")))
        .join(branches, "product", "left")
    )


def rank_versions(versions: DataFrame, min_version: str, max_version: str) -> DataFrame:
    """Rank distinct (`product`, `version`) pairs in release order and flag those within an inclusive range."""
    with_sort_key = materialize(
        versions.distinct().withColumn("key", version_key(F.col("version")))
    )
    releases = (
        with_sort_key.where("key IS NOT NULL").select("product", "key").distinct()
    )
    ranks = with_row_numbers(releases, ["product"], ["key"], "version_rank")
    bounds = F.transform(F.array(F.lit(min_version), F.lit(max_version)), version_key)
    in_range = F.col("key").between(bounds[0], bounds[1]).alias("in_range")
    return with_sort_key.join(ranks, ["product", "key"], "left").select(
        "product", "version", "version_rank", in_range
    )


def get_top_versions(
    reports: DataFrame,
    as_of: datetime,
    top_n: int = 3,
    beta_picks: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return each product's `top_n` versions by number of reports completed in the day before `as_of`.

    `beta_picks` maps a product to the number of its most-reported beta versions to include as well.
    """
    completed_at = F.col("completed_datetime")
    is_beta = F.col("version").contains("b")
    counts = (
        reports.where(
            (completed_at > as_utc(as_of) - DAY) & (completed_at < as_utc(as_of))
        )
        .groupBy("product", "version")
        .agg(F.count("*").alias("report_count"))
    )
    ranked = with_row_numbers(
        counts, ["product"], [F.desc("report_count"), "version"], "version_position"
    )
    top_betas = (
        top_n_per_group(
            ranked.where(is_beta & (F.col("product") == product)),
            ["product"],
            ["version_position"],
            limit,
        )
        for product, limit in (beta_picks or {}).items()
        if limit
    )
    top_versions = ranked.where(F.col("version_position") <= top_n).withColumn(
        "list_position", F.lit(None)
    )
    return (
        union_all(top_versions, *top_betas)
        .groupBy(*ranked.columns)
        .agg((F.count("list_position") > 0).alias("is_beta_pick"))
    )


def derive_feed_versions(releases: DataFrame, lookups: DataFrame) -> DataFrame:
    """Derive catalog rows from release builds.

    A release first ships unchanged to the beta channel, so it also produces a final beta row with the same builds.
    """
    with_product = releases.join(_get_feed_products(lookups), "folder")
    feed_releases = with_product.where(
        major_minor(F.col("version")) >= F.col("feed_from")
    )
    beta_numbers = F.expr(
        f"if(build_type = 'Release', array(NULL, {FINAL_BETA}), array(beta_number))"
    )
    suffix = F.expr(
        "CASE WHEN build_type = 'Beta' THEN 'b' || number WHEN number IS NULL THEN '' ELSE '(beta)' END"
    )
    versions = (
        feed_releases.withColumn("number", F.explode(beta_numbers))
        .groupBy(
            "product_name",
            F.concat("version", suffix).alias("version_string"),
            F.col("version").alias("release_version"),
            F.when(F.isnull("number"), "Release").otherwise("Beta").alias("build_type"),
            F.col("number").alias("beta_number"),
        )
        .agg(
            parse_date_prefix(F.min("build_id").cast("string")).alias("start_date"),
            F.sort_array(F.collect_set(F.struct("build_id", "platform"))).alias(
                "builds"
            ),
        )
    )
    visible_days = F.coalesce(
        *(
            F.when(F.col("build_type") == build_type, days)
            for build_type, days in _VISIBLE_DAYS.items()
        )
    )
    return versions.withColumns(
        {"origin": F.lit("feed"), "end_date": F.date_add("start_date", visible_days)}
    )


def merge_feed_versions(catalog: DataFrame, feed_versions: DataFrame) -> DataFrame:
    """Upsert the output of `derive_feed_versions` into the catalog.

    Existing versions gain any new builds. Inserted versions are flagged `is_new` and inherit the throttle of the
    product's latest feed version with the same build type.
    """
    feed_builds = feed_versions.select(*CATALOG_KEY, F.col("builds").alias("seen"))
    existing_versions = catalog.join(feed_builds, CATALOG_KEY, "left").withColumns(
        {
            "builds": F.coalesce(F.array_union("builds", "seen"), "builds", "seen"),
            "is_new": F.lit(False),
        }
    )
    throttles = catalog.groupBy("origin", "product_name", "build_type").agg(
        F.max_by("throttle", "product_version_id").alias("throttle")
    )
    new_versions = (
        feed_versions.join(catalog, CATALOG_KEY, "left_anti")
        .join(throttles, ["origin", "product_name", "build_type"], "left")
        .withColumns(
            {"featured": F.lit(False), "ignored": F.lit(False), "is_new": F.lit(True)}
        )
    )
    merged = union_all(existing_versions, new_versions).select(
        *catalog.columns, "is_new"
    )
    return _assign_missing_ids(merged)


def build_merged_catalog(catalog: DataFrame) -> DataFrame:
    """Return all feed versions plus manual versions whose release is not in the feed, each with its `build_ids`."""
    has_feed_version = F.bool_or(F.col("origin") == "feed").over(
        Window.partitionBy("product_name", "release_version")
    )
    versions = catalog.withColumn("shadowed", has_feed_version).where(
        "origin = 'feed' OR origin = 'manual' AND NOT shadowed"
    )
    return versions.drop("shadowed").withColumn("build_ids", build_ids())


def with_current_version_flags(catalog: DataFrame, day: date) -> DataFrame:
    """Return the merged catalog with `is_current` and `is_featured` flags as of `day`.

    A product with no current featured version falls back to its latest current version of each build type.
    """
    is_current = (
        F.lit(day).between(F.col("start_date"), F.col("end_date")).eqNullSafe(True)
    )
    is_explicitly_featured = is_current & F.col("featured").eqNullSafe(True)
    latest_first = Window.partitionBy("product_name", "build_type", is_current).orderBy(
        F.desc_nulls_last("key"),
        F.desc_nulls_first("beta_number"),
        F.desc("product_version_id"),
    )
    is_fallback = (
        is_current
        & F.isnotnull("build_type")
        & (F.row_number().over(latest_first) == 1)
    )
    is_featured = F.when(
        F.bool_or(is_explicitly_featured).over(Window.partitionBy("product_name")),
        is_explicitly_featured,
    ).otherwise(is_fallback)
    with_sort_key = build_merged_catalog(catalog).withColumn(
        "key", version_key(F.col("release_version"))
    )
    return with_sort_key.withColumns(
        {"is_current": is_current, "is_featured": is_featured}
    ).drop("key")


def apply_changes(
    catalog: DataFrame, changes: DataFrame, lookups: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert changes and return the catalog with an `outcome` per row, and the rejected changes with a `reason`.

    Changes are keyed by origin, product and version string. The other columns hold new values; null or missing
    columns leave the existing value unchanged. Feed versions share a throttle per channel, so a throttle update
    applies to all feed versions of that product and build type. Feed-maintained versions cannot be inserted manually.
    """
    editable_columns = (*FEED_EDITABLE_COLUMNS, *MANUAL_EDITABLE_COLUMNS)
    changes = changes.to(
        catalog.select(*CATALOG_KEY, *editable_columns).schema.toNullable()
    )
    changes = deduplicate_by_key(changes, CATALOG_KEY, editable_columns)

    is_feed = F.col("origin") == "feed"
    channel_window = Window.partitionBy("origin", "product_name", "build_type")
    channel_throttle = F.when(
        is_feed & F.isnotnull("build_type"),
        F.max("change.throttle").over(channel_window),
    )
    updated = catalog.join(
        changes.select(*CATALOG_KEY, F.struct(*editable_columns).alias("change")),
        CATALOG_KEY,
        "left",
    )
    updated = updated.withColumns(
        {
            **{
                name: F.coalesce(f"change.{name}", name)
                for name in FEED_EDITABLE_COLUMNS
            },
            **{
                name: F.coalesce(F.when(~is_feed, F.col(f"change.{name}")), name)
                for name in MANUAL_EDITABLE_COLUMNS
            },
            "throttle": F.coalesce(channel_throttle, "change.throttle", "throttle"),
            "outcome": F.when(F.isnull("change"), "kept").otherwise("edited"),
        }
    )

    version = F.col("version_string")
    is_feed_maintained = ~version.contains("a") & (
        major_minor(version) >= F.col("feed_from")
    )
    first_feed_versions = (
        _get_feed_products(lookups)
        .groupBy("product_name")
        .agg(F.min("feed_from").alias("feed_from"))
    )
    insert_candidates = (
        changes.join(catalog, CATALOG_KEY, "left_anti")
        .join(first_feed_versions, "product_name", "left")
        .withColumn(
            "reason",
            F.when(
                is_feed | is_feed_maintained,
                "only the release feed may add this version",
            ),
        )
        .drop("feed_from")
    )
    inserted = insert_candidates.where("reason IS NULL").withColumns(
        {
            "release_version": F.coalesce("release_version", version),
            "ignored": F.coalesce("ignored", F.lit(False)),
            "outcome": F.lit("added"),
        }
    )
    merged = union_all(updated, inserted).select(*catalog.columns, "outcome")
    return _assign_missing_ids(merged), insert_candidates.where("reason IS NOT NULL")
