"""Record linkage: duplicate reports, hang pairs and signature-to-bug links."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crashlens.jobs import bugs as bug_jobs
from crashlens.jobs.facts import store_duplicates
from crashlens.operators import bugs, duplicates, hangs
from crashlens.plans.scratch import materialize
from crashlens.sources import files, tables
from crashlens.sources.inputs import InputTables
from crashlens.sources.store import Store


def find_duplicate_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Find duplicate reports of the same crash from the same installation, and add them to the duplicates table.

    Each run processes the one-hour windows whose end time is in (`start`, `end`].
    """
    store = Store(spark, out_dir)
    store_duplicates(store, InputTables(spark, data_dir).reports, start, end)
    return store[tables.DUPLICATES].read().drop("report_date")


def duplicate_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve duplicate links transitively across windows, so that a crash loop lasting hours counts as one incident."""
    return duplicates.group_into_incidents(
        duplicates.find_duplicates(InputTables(spark, data_dir).reports)
    )


def hang_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hang report, find the other reports of the same hang."""
    return hangs.hang_pairs(InputTables(spark, data_dir).reports)


def hang_pair_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the browser and plugin signature pairs that occur in the same hang, by Flash version."""
    return hangs.count_hang_signature_pairs(InputTables(spark, data_dir).reports)


def sync_bug_links(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    feed_csv: str | None = None,
) -> DataFrame:
    """Apply bug tracker changes from the input table or a CSV export to the stored bugs and their signature links."""
    data = InputTables(spark, data_dir)
    store = Store(spark, out_dir)
    bug_jobs.sync_bugs(
        store,
        files.read_bug_csv(spark, feed_csv) if feed_csv else data.bug_feed,
        data.reports,
    )
    return bug_jobs.read_bug_links(store)


def bugs_for_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each signature's bugs, unresolved first, with the other signatures linked to those bugs."""
    data = InputTables(spark, data_dir)
    return bugs.rank_bugs_by_signature(
        materialize(bugs.bug_links(data.bug_feed, data.reports))
    )


def related_signature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group signatures into connected components by shared bugs, and sum the crashes in each group."""
    data = InputTables(spark, data_dir)
    return bugs.group_related_signatures(
        materialize(bugs.bug_links(data.bug_feed, data.reports)), data.reports
    )
