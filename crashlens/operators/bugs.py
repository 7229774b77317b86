"""Link bugs to the crash signatures they reference."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.text import null_to_empty, strip
from crashlens.plans.graphs import connected_components
from crashlens.plans.joins import join_salted, with_group_aggregates
from crashlens.plans.projection import with_once
from crashlens.plans.ranking import deduplicate_by_key
from crashlens.plans.running import with_row_numbers

# The bug tracker's open statuses, and its resolutions in the order used to sort bugs.
OPEN_STATUSES = ("UNCONFIRMED", "NEW", "ASSIGNED", "REOPENED")
RESOLUTION_ORDER = (
    "",
    "WORKSFORME",
    "WONTFIX",
    "DUPLICATE",
    "INVALID",
    "FIXED",
    "INCOMPLETE",
)


def get_latest_bug_states(feed: DataFrame) -> DataFrame:
    """Return the latest record for each bug, with the distinct `signatures` parsed from its closed [@ ... ] markers."""
    # Match unclosed markers too and filter them out afterwards, so that the regex does not repeatedly rescan the text.
    markers = F.regexp_extract_all(
        null_to_empty("cf_crash_signature"), F.lit(r"\[@([^\]]*\]?)"), 1
    )
    closed_markers = F.filter(markers, lambda marker: marker.endswith("]"))
    signatures = F.transform(
        closed_markers, lambda marker: strip(F.substring_index(marker, "]", 1))
    )
    latest = deduplicate_by_key(feed, ["bug_id"], [F.desc("fetched_at")])
    return with_once(latest, signatures=F.array_distinct(signatures)).drop(
        "cf_crash_signature"
    )


def build_bug_signature_links(bug_states: DataFrame, reports: DataFrame) -> DataFrame:
    """Return one row per bug and referenced signature, keeping only signatures that appear in `reports`."""
    signature = F.explode("signatures").alias("signature")
    exploded = bug_states.select(
        "bug_id", signature, "bug_status", "resolution", "short_desc"
    )
    return join_salted(
        exploded, reports.select("signature").distinct(), ["signature"], "bug_id"
    ).select(*exploded.columns)


def bug_links(feed: DataFrame, reports: DataFrame) -> DataFrame:
    """Build bug-signature links from the latest state of each bug in the feed."""
    return build_bug_signature_links(get_latest_bug_states(feed), reports)


def bug_ids_by_signature(links: DataFrame) -> DataFrame:
    return links.groupBy("signature").agg(
        F.sort_array(F.collect_list("bug_id")).alias("bug_ids")
    )


def with_open_flag(links: DataFrame) -> DataFrame:
    return links.withColumn(
        "is_open", F.col("bug_status").isin(*OPEN_STATUSES).eqNullSafe(True)
    )


def _resolution_rank() -> Column:
    return F.array_position(
        F.lit(list(RESOLUTION_ORDER)), strip(null_to_empty("resolution"))
    ).alias("rank")


def collect_bugs_by_signature(links: DataFrame) -> DataFrame:
    """Collect each signature's `bugs` with their state, in the same order as `rank_bugs_by_signature`."""
    bug = F.struct("bug_id", "bug_status", "resolution", "short_desc", "is_open").alias(
        "bug"
    )
    sorted_bugs = F.sort_array(F.collect_list(F.struct(_resolution_rank(), bug)))["bug"]
    return with_open_flag(links).groupBy("signature").agg(sorted_bugs.alias("bugs"))


def rank_bugs_by_signature(links: DataFrame) -> DataFrame:
    """Rank each signature's bugs, unresolved first, and list each bug's other signatures."""
    ranked = with_open_flag(links).select(
        "signature", "bug_id", "resolution", "is_open", _resolution_rank()
    )
    numbered = with_row_numbers(
        ranked, ["signature"], ["rank", "bug_id"], "list_position"
    )
    signatures_by_bug = links.groupBy("bug_id").agg(
        F.sort_array(F.collect_list("signature")).alias("signatures")
    )
    related_signatures = F.array_remove("signatures", F.col("signature")).alias(
        "related_signatures"
    )
    return numbered.join(signatures_by_bug, "bug_id").select(
        *numbered.drop("rank").columns, related_signatures
    )


def group_related_signatures(links: DataFrame, reports: DataFrame) -> DataFrame:
    """Group signatures that are connected through shared bugs, and count each group's bugs and crashes.

    Each bug adds an edge from each of its signatures to its minimum one, which avoids generating all pairs.
    """
    pairs = links.select("bug_id", "signature")
    edges = with_group_aggregates(
        pairs, ["bug_id"], "signature", {"anchor": F.min("signature")}
    )
    components = connected_components(edges.select("signature", "anchor")).toDF(
        "signature", "smallest"
    )
    signature_stats = (
        edges.groupBy("signature")
        .agg(F.count_if(F.col("signature") == F.col("anchor")).alias("anchored_bugs"))
        .join(reports.groupBy("signature").count(), "signature")
        .join(components, "signature", "left")
        .withColumn("group_signature", F.coalesce("smallest", "signature"))
    )
    aggregates = {
        "group_size": F.count("*"),
        "group_bugs": F.sum("anchored_bugs"),
        "group_crashes": F.sum("count"),
    }
    return with_group_aggregates(
        signature_stats, ["group_signature"], "signature", aggregates
    ).select("signature", "group_signature", *aggregates)
