"""Run the end-to-end pipeline as one job, from pending submissions to each version's top crashers.

Each stage tracks its own progress: the processor in the receipt ledger, and the facts in the reports table's log of
changed days. If a run fails between stages, the next run completes the work even if there are no new submissions.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.signatures import SignatureRules
from crashlens.functions.times import DAY
from crashlens.jobs.processing import process
from crashlens.operators import facts, trends
from crashlens.plans.actions import run_concurrently
from crashlens.plans.scratch import scratch_scope
from crashlens.sources import tables
from crashlens.sources.inputs import InputTables
from crashlens.sources.store import Store

PERIOD_DAYS = 7

_CONSUMER_NAME = "daily_facts"


def recount_changed_days(store: Store, catalog: DataFrame) -> None:
    """Recompute the daily facts for the days whose stored reports had inserts, updates or deletes."""
    reports_table = store[tables.REPORTS]
    if changed_days := reports_table.changed_days(_CONSUMER_NAME):
        reports = reports_table.read_days(changed_days)
        fresh_reports = reports.join(
            store[tables.REPORT_FRAMES].read_days(changed_days), "uuid", "left_semi"
        )
        counts_by_table = {
            tables.SIGNATURE_COUNTS: facts.daily_signature_counts(reports, catalog),
            tables.FRESH_SIGNATURE_COUNTS: facts.daily_signature_counts(
                fresh_reports, catalog
            ),
            tables.CRASH_COUNTS: facts.daily_crash_counts(reports, catalog),
        }
        run_concurrently(
            store.spark,
            *(
                partial(store[spec].replace, df, changed_days)
                for spec, df in counts_by_table.items()
            ),
        )
    reports_table.mark_followed(_CONSUMER_NAME)


def publish_top_crashers(store: Store, end: date) -> None:
    """Rebuild the top crasher lists from the stored facts, adding `fresh_count` for reports processed by this store."""
    counts_table = store[tables.SIGNATURE_COUNTS]
    join_keys = ["product_version_id", "signature"]
    end_dates = trends.get_latest_fact_dates(counts_table.read(), end)
    days = {
        end_date - offset * DAY
        for end_date in end_dates.values()
        for offset in range(2 * PERIOD_DAYS)
    }
    fresh_counts = (
        trends.select_comparison_periods(
            store[tables.FRESH_SIGNATURE_COUNTS].read_days(days), end_dates, PERIOD_DAYS
        )
        .where("periods_back = 0")
        .groupBy(*join_keys)
        .agg(F.sum("report_count").alias("fresh_count"))
    )
    top_crashers = trends.top_crasher_trends(
        counts_table.read_days(days), end_dates, PERIOD_DAYS
    )
    store[tables.TOP_CRASHER_LISTS].replace(
        top_crashers.join(fresh_counts, join_keys, "left").fillna({"fresh_count": 0})
    )


@scratch_scope()
def run_service(
    store: Store, data: InputTables, rules: SignatureRules, end: date
) -> None:
    process(
        store, data.raw_crashes, data.stack_dumps, rules, data.reports, only_new=True
    )
    recount_changed_days(store, data.product_versions)
    publish_top_crashers(store, end)
