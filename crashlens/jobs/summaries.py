"""Nightly and backfill jobs for the daily summary tables."""

import logging
from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

import pyarrow
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.times import Days
from crashlens.jobs.catalog import add_feed_versions
from crashlens.jobs.facts import merge_sightings
from crashlens.operators import bugs, builds, dimensions, facts, signatures, trends
from crashlens.operators.catalog import validate_product
from crashlens.operators.reports import filter_submitted_on
from crashlens.plans.actions import run_concurrently
from crashlens.plans.joins import broadcast_if_small
from crashlens.plans.projection import union_all
from crashlens.plans.scratch import materialize, scratch_scope
from crashlens.sources import tables
from crashlens.sources.inputs import InputTables
from crashlens.sources.store import Store
from crashlens.sources.stored_table import TableSpec

FACT_SOURCES = {
    tables.SIGNATURE_COUNTS: "reports",
    tables.CRASH_COUNTS: "reports",
    tables.ACTIVE_USERS: "raw_adu",
}

log = logging.getLogger(__name__)


class StepsFailedError(RuntimeError):
    """Raised when any step of a run fails. The step log lists the failures; independent steps still complete."""


class _StepTracker:
    """Records each step's outcome and skips steps whose prerequisite did not succeed."""

    def __init__(self) -> None:
        self.started_at = datetime.now(UTC)
        self.outcomes: dict[str, tuple[str, str]] = {}

    def run(
        self, step: str, action: Callable[[], object], needs: str | None = None
    ) -> None:
        if needs and self.outcomes[needs][0] != "succeeded":
            self.outcomes[step] = ("skipped", f"needs {needs}")
            return
        try:
            action()
        except Exception as error:
            log.exception("step %s failed", step)
            self.outcomes[step] = ("failed", str(error).partition("\n")[0])
        else:
            self.outcomes[step] = ("succeeded", "")

    def close(self, store: Store) -> None:
        log_entries = [
            {
                "started_at": self.started_at,
                "step": step,
                "status": status,
                "detail": detail,
            }
            for step, (status, detail) in self.outcomes.items()
        ]
        store[tables.STEP_LOG].append(
            store.spark.createDataFrame(pyarrow.Table.from_pylist(log_entries))
        )
        if failed_steps := [
            step for step, (status, _) in self.outcomes.items() if status == "failed"
        ]:
            raise StepsFailedError(", ".join(failed_steps))


def daily_facts(
    spec: TableSpec, source: DataFrame, catalog: DataFrame, days: Days
) -> DataFrame:
    """Compute one of the three daily fact tables for `days` from its source table in `FACT_SOURCES`."""
    if spec is tables.ACTIVE_USERS:
        return facts.daily_active_users(
            source.where(days.cover(F.col("adu_date"))), catalog
        )
    count_fn = (
        facts.daily_signature_counts
        if spec is tables.SIGNATURE_COUNTS
        else facts.daily_crash_counts
    )
    return count_fn(filter_submitted_on(source, days), catalog)


def _find_input_gaps(reports: DataFrame, raw_adu: DataFrame, days: Days) -> DataFrame:
    """Return the days missing reports or usage data. Open bounds default to the first and last day with any input."""
    input_days = reports.selectExpr("report_date AS day", "'reports' AS input")
    input_days = input_days.union(raw_adu.selectExpr("adu_date", "'raw_adu'"))
    first_day = F.coalesce(F.lit(days.first), F.min("day"))
    last_day = F.coalesce(F.lit(days.last), F.max("day"))
    coverage = (
        input_days.where(days.cover(F.col("day")))
        .distinct()
        .agg(
            F.sequence(first_day, last_day).alias("all"),
            *(
                F.expr(f"collect_set(day) FILTER (WHERE input = '{name}') AS {name}")
                for name in ("reports", "raw_adu")
            ),
        )
    )
    coverage_by_input = coverage.selectExpr(
        "all",
        "stack(2, 'reports', reports, 'raw_adu', raw_adu) AS (missing_input, present)",
    )
    return coverage_by_input.select(
        F.explode(F.array_except("all", "present")).alias("gap_date"), "missing_input"
    )


@scratch_scope()
def update_summaries(store: Store, data: InputTables, days: Days) -> None:
    """Update the catalog and then the daily summary tables, overwriting the partitions in `days`.

    A failed step does not block independent steps. Failures are raised as `StepsFailedError` at the end of the run.
    """
    reports = filter_submitted_on(data.reports, days)
    tracker = _StepTracker()
    catalog_table = store[tables.CATALOG]

    def replace_facts(spec: TableSpec) -> None:
        def write() -> None:
            store[spec].replace(
                daily_facts(
                    spec, getattr(data, FACT_SOURCES[spec]), catalog_table.read(), days
                ),
                days,
            )

        tracker.run(spec.name, write, needs="catalog")

    def rank_signatures() -> None:
        counts = (
            store[tables.SIGNATURE_COUNTS]
            .read()
            .where(days.cover(F.col("report_date")))
        )
        store[tables.SIGNATURE_RANKINGS].replace(
            trends.signature_rankings(counts), days
        )

    def count_and_rank_signatures() -> None:
        replace_facts(tables.SIGNATURE_COUNTS)
        tracker.run(
            "signature_rankings", rank_signatures, needs=tables.SIGNATURE_COUNTS.name
        )

    def update_signature_catalog() -> None:
        sightings_table = store[tables.VERSION_SIGHTINGS]
        merge_sightings(
            sightings_table,
            signatures.get_first_seen_by_version(reports, catalog_table.read()),
        )
        bug_links = bugs.bug_links(data.bug_feed, sightings_table.read())
        known_signatures = signatures.signature_catalog(
            sightings_table.read(), catalog_table.read()
        )
        store[tables.SIGNATURE_CATALOG].replace(
            signatures.with_bug_ids(known_signatures, bug_links)
        )

    def update_catalog() -> None:
        releases = builds.release_builds(data.build_files)
        add_feed_versions(store, releases, data.lookups, data.product_versions)

    def record_input_gaps() -> None:
        store[tables.INPUT_GAPS].replace(
            _find_input_gaps(reports, data.raw_adu, days), days
        )
        if not store.require(tables.INPUT_GAPS, days).isEmpty():
            log.warning(
                "some days lack reports or usage; see %s", store[tables.INPUT_GAPS].path
            )

    def update_catalog_and_downstream() -> None:
        tracker.run("catalog", update_catalog)
        run_concurrently(
            store.spark,
            count_and_rank_signatures,
            lambda: tracker.run(
                "signature_catalog", update_signature_catalog, needs="catalog"
            ),
            lambda: replace_facts(tables.CRASH_COUNTS),
            lambda: replace_facts(tables.ACTIVE_USERS),
        )

    run_concurrently(
        store.spark,
        update_catalog_and_downstream,
        lambda: tracker.run(
            "os_versions",
            lambda: store[tables.OS_VERSIONS].append_new(
                dimensions.os_versions(reports)
            ),
        ),
        lambda: tracker.run("input_gaps", record_input_gaps),
    )
    tracker.close(store)


def _version_totals(store: Store, suffix: str) -> DataFrame:
    group_keys = ["report_date", "product_version_id"]
    all_counts = union_all(
        store[tables.SIGNATURE_COUNTS].read(), store[tables.CRASH_COUNTS].read()
    )
    return all_counts.groupBy(*group_keys).agg(
        F.sum("report_count").alias(f"reports_{suffix}"),
        F.sum("crash_count").alias(f"crashes_{suffix}"),
    )


def backfill(
    store: Store,
    reports: DataFrame,
    raw_adu: DataFrame,
    catalog: DataFrame,
    days: Days,
    product: str | None = None,
) -> DataFrame:
    """Recompute the three daily fact tables for `days`, optionally for one product, to pick up late-arriving reports.

    Returns the totals per day and version before and after the backfill.
    """
    if product:
        validate_product(catalog, product)
    totals_before = materialize(_version_totals(store, "before"))
    product_reports = (
        reports.where(F.lower("product") == F.lower(F.lit(product)))
        if product
        else reports
    )
    product_versions = broadcast_if_small(
        catalog.where(F.col("product_name") == product)
    )

    def recompute_facts(spec: TableSpec) -> None:
        fact_rows = daily_facts(
            spec,
            {"reports": product_reports, "raw_adu": raw_adu}[FACT_SOURCES[spec]],
            catalog,
            days,
        )
        if product:
            stored_rows = store[spec].read().where(days.cover(F.col(spec.day)))
            other_product_rows = stored_rows.join(
                product_versions, "product_version_id", "left_anti"
            )
            fact_rows = fact_rows.join(
                product_versions, "product_version_id", "left_semi"
            ).unionByName(other_product_rows)
        (store[spec].rewrite if product else store[spec].replace)(fact_rows, days)

    run_concurrently(
        store.spark, *(partial(recompute_facts, spec) for spec in tables.DAILY_FACTS)
    )
    totals = totals_before.join(
        _version_totals(store, "after"), ["report_date", "product_version_id"], "full"
    ).fillna(0)
    return totals.select(
        *totals_before.columns[:2],
        "reports_before",
        "reports_after",
        "crashes_before",
        "crashes_after",
    )
