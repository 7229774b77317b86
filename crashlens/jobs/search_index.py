"""Maintain the daily inverted index that serves text searches without scanning the source text."""

from pyspark.sql import DataFrame

from crashlens.functions.times import Days
from crashlens.operators import term_index
from crashlens.operators.reports import filter_submitted_on
from crashlens.sources import tables
from crashlens.sources.store import Store


def rebuild_index_partitions(store: Store, reports: DataFrame, days: Days) -> None:
    """Overwrite the index partitions for `days`, and remove reports reprocessed into them from all other partitions.

    Writes are ordered so that posting lists never reference a report missing from the searchable reports table. This
    lets a retry find any entries left by a failed run.
    """
    postings_table = store[tables.SEARCH_TERMS]
    searchable_table = store[tables.SEARCHABLE_REPORTS]
    reports_to_index = filter_submitted_on(reports, days)
    if other_days := {
        day
        for day in searchable_table.days_holding(reports_to_index)
        if day not in days
    }:
        if stale_days := searchable_table.days_in(
            searchable_table.read_days(other_days).join(
                reports_to_index, "uuid", "left_semi"
            )
        ):
            retained_reports = searchable_table.read_days(stale_days).join(
                reports_to_index, "uuid", "left_anti"
            )
            postings_table.rewrite(
                term_index.filter_posting_lists(
                    postings_table.read_days(stale_days), retained_reports
                ),
                stale_days,
            )
            searchable_table.replace(retained_reports, stale_days)
    searchable_table.replace(reports_to_index, days)
    postings_table.replace(term_index.build_posting_lists(reports_to_index), days)
