"""Jobs that update the release catalog. The catalog table defaults to `initial` until it is first written."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators import catalog
from crashlens.plans.actions import run_concurrently
from crashlens.plans.projection import union_all
from crashlens.plans.scratch import materialize
from crashlens.sources import tables
from crashlens.sources.store import Store


def add_feed_versions(
    store: Store, releases: DataFrame, lookups: DataFrame, initial: DataFrame
) -> DataFrame:
    """Insert and return the new versions derived from release builds, and add new builds to existing versions."""
    existing = store[tables.CATALOG].read_or(initial)
    feed_versions = catalog.derive_feed_versions(releases, lookups)
    merged = materialize(catalog.merge_feed_versions(existing, feed_versions))
    store[tables.CATALOG].rewrite(merged)
    return merged.where("is_new")


def apply_changes(
    store: Store, changes: DataFrame, lookups: DataFrame, initial: DataFrame
) -> DataFrame:
    """Merge inserts and updates into the catalog. Return every version and rejected change with its `outcome`."""
    merged, rejected = catalog.apply_changes(
        store[tables.CATALOG].read_or(initial), materialize(changes), lookups
    )
    rejected_outcomes = rejected.selectExpr(
        *catalog.CATALOG_KEY, "reason", "'rejected' AS outcome"
    )
    outcomes = materialize(union_all(merged, rejected_outcomes))
    run_concurrently(
        store.spark,
        lambda: store[tables.CATALOG].rewrite(outcomes.where("outcome != 'rejected'")),
        lambda: store[tables.REJECTED_CHANGES].append_new(
            outcomes.where("outcome = 'rejected'")
        ),
    )
    return outcomes.select(
        *catalog.CATALOG_KEY, "outcome", "featured", "end_date", "throttle"
    )


def _count_facts_by_version(store: Store, count_col: str) -> DataFrame:
    first, second, third = (
        store[spec].read().select("product_version_id") for spec in tables.DAILY_FACTS
    )
    return (
        first.union(second)
        .union(third)
        .groupBy("product_version_id")
        .agg(F.count("*").alias(count_col))
    )


def prune_final_betas(store: Store, initial: DataFrame) -> DataFrame:
    """Delete the final betas that have no builds, and their daily facts. Return a summary row per final beta.

    The facts are deleted first, so that an interrupted job leaves no orphaned fact rows.
    """
    flagged = (
        store[tables.CATALOG]
        .read_or(initial)
        .withColumn("removed", catalog.is_empty_final_beta())
    )
    versions = materialize(
        flagged.join(
            _count_facts_by_version(store, "facts_before"), "product_version_id", "left"
        )
    )
    removal_flags = versions.select("product_version_id", "removed")
    delete_tasks = (
        partial(store[spec].drop_rows, F.col("removed"), removal_flags)
        for spec in tables.DAILY_FACTS
    )
    run_concurrently(store.spark, *delete_tasks)
    store[tables.CATALOG].rewrite(versions.where("NOT removed"))
    return (
        versions.where(catalog.is_final_beta())
        .join(
            _count_facts_by_version(store, "facts_after"), "product_version_id", "left"
        )
        .select(
            "product_version_id",
            "product_name",
            "version_string",
            "removed",
            "facts_before",
            "facts_after",
        )
        .fillna(0)
    )
