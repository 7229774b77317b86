"""Incremental sync of stored bugs with the bug tracker."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators import bugs
from crashlens.plans.actions import get_max_timestamp, run_concurrently
from crashlens.plans.scratch import materialize
from crashlens.sources import tables
from crashlens.sources.store import Store


def sync_bugs(store: Store, feed_df: DataFrame, reports_df: DataFrame) -> None:
    """Upsert the bugs fetched since the last run, replacing each changed bug's links with those of its latest state.

    An existing bug is deleted once it has no signature markers left. A new bug is inserted only if it references a
    known signature.
    """
    watermark = store.progress("sync_bugs")
    changes_df = materialize(
        bugs.get_latest_bug_states(
            feed_df.where(F.col("fetched_at") > watermark) if watermark else feed_df
        )
    )
    bug_table = store[tables.BUGS]
    link_table = store[tables.BUG_LINKS]

    def merge_changes() -> None:
        unchanged_links_df = link_table.read().join(changes_df, "bug_id", "left_anti")
        link_table.rewrite(
            unchanged_links_df.unionByName(
                link_table.conform(
                    bugs.build_bug_signature_links(changes_df, reports_df)
                )
            )
        )
        existing_df = bug_table.read()
        tracked_ids_df = existing_df.select("bug_id").union(
            link_table.read().select("bug_id")
        )
        upserts_df = changes_df.where("size(signatures) > 0").join(
            tracked_ids_df, "bug_id", "left_semi"
        )
        bug_table.rewrite(
            existing_df.join(changes_df, "bug_id", "left_anti").unionByName(
                bug_table.conform(upserts_df)
            )
        )

    _, new_watermark = run_concurrently(
        store.spark, merge_changes, lambda: get_max_timestamp(changes_df, "fetched_at")
    )
    store.save_progress("sync_bugs", new_watermark)


def read_bug_links(store: Store) -> DataFrame:
    return store[tables.BUG_LINKS].read().join(store[tables.BUGS].read(), "bug_id")
