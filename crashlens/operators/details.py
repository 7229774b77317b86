"""Build a nested document with the full details of each crash report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions import stack_text
from crashlens.functions.arrays import bind_once, lookup_value
from crashlens.functions.source_links import source_link, source_server
from crashlens.operators import bugs, hangs, stacks
from crashlens.operators.reports import PRIVATE_COLUMNS, with_report_date
from crashlens.plans.joins import broadcast_if_small, join_lookup

NO_PARTNER_NOTE = "the other half of this hang was not found"


def _named_struct(columns: dict[str, Column]) -> Column:
    return F.struct(*(column.alias(name) for name, column in columns.items()))


def _parse_modules(header: Column) -> Column:
    lines = F.transform(
        stack_text.filter_header_lines(header, "Module"), stack_text.split_fields
    )
    return F.transform(
        lines, lambda fields: _named_struct(stack_text.module_columns(fields))
    )


def _parse_threads(link_formats: dict[str, str]) -> Column:
    """Parse the dump into an array of threads, each with its frames in their original order.

    Frames are grouped within the row rather than exploded, since they far outnumber reports.
    """

    def parse_frame(fields: Column) -> Column:
        columns = stack_text.frame_columns(fields)

        def build_link(path_parts: Column) -> Column:
            return source_link(
                lookup_value(link_formats, source_server(path_parts)),
                path_parts,
                columns["source_line"],
            )

        return _named_struct(
            columns
            | {
                "source_link": bind_once(
                    F.split(columns["source_path"], ":"), build_link
                )
            }
        )

    def group_by_thread(frames: Column) -> Column:
        def build_thread(thread_num: Column) -> Column:
            return _named_struct(
                {
                    "thread_num": thread_num,
                    "frames": F.filter(
                        frames, lambda frame: frame["thread_num"] == thread_num
                    ),
                }
            )

        return F.transform(
            F.sort_array(F.array_distinct(frames["thread_num"])), build_thread
        )

    return bind_once(
        F.transform(
            F.transform(stack_text.frame_lines("dump"), stack_text.split_fields),
            parse_frame,
        ),
        group_by_thread,
    )


def _collect_addon_details(reports: DataFrame, lookups: DataFrame) -> DataFrame:
    """Collect the add-ons of each `report_id` in their original order, enriched with lookup metadata.

    The add-on site takes precedence over the local list.
    """

    def prefer_site_value(field: str) -> Column:
        return F.max_by(field, F.col("kind") == "addon_site")

    addon_lookup = (
        lookups.where("kind IN ('addon_local', 'addon_site')")
        .groupBy(F.col("entry").alias("addon_id"))
        .agg(
            prefer_site_value("title").alias("name"),
            prefer_site_value("url").alias("link"),
            F.expr(
                "max(entry_version) FILTER (WHERE kind = 'addon_site') AS latest_version"
            ),
        )
    )
    addon = F.struct(
        "addon_id",
        "addon_version",
        "name",
        "link",
        "latest_version",
        F.expr("(addon_version != latest_version) IS TRUE AS is_outdated"),
    )
    return (
        reports.select("report_id", F.posexplode("addons").alias("place", "entry"))
        .select("report_id", "place", "entry.*")
        .join(broadcast_if_small(addon_lookup), "addon_id", "left")
        .groupBy("report_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", addon.alias("addon"))))[
                "addon"
            ].alias("addons")
        )
    )


def crash_details(
    selected_reports: DataFrame,
    all_reports: DataFrame,
    bug_links: DataFrame,
    lookups: DataFrame,
) -> DataFrame:
    """Build a document for each selected report, without private columns. Hang partners come from `all_reports`."""
    report_keys = selected_reports.select("report_id", "signature")
    enrichments = (
        join_lookup(
            report_keys,
            bugs.collect_bugs_by_signature(bug_links.where("signature != ''")),
            ["signature"],
            "report_id",
            "left",
        )
        .join(_collect_addon_details(selected_reports, lookups), "report_id", "left")
        .join(
            hangs.find_hang_partners(selected_reports, all_reports), "report_id", "left"
        )
    )
    header = F.col("header")
    is_hang = F.expr("(hangid != '') IS TRUE")
    # There is only one link format per source server, so collect them to the driver and inline them in the plan.
    link_formats = dict(stacks.get_link_formats(lookups).collect())
    return (
        with_report_date(selected_reports)
        .drop(*PRIVATE_COLUMNS, "addons")
        .join(enrichments.drop("signature"), "report_id")
        .withColumn("header", stack_text.extract_header("dump"))
        .withColumns(
            {
                "crashing_thread": stack_text.crashing_thread(
                    stack_text.last_header_fields(header, "Crash")
                ),
                "modules": _parse_modules(header),
                "threads": _parse_threads(link_formats),
                "addons": F.coalesce("addons", F.array()),
                "bugs": F.coalesce("bugs", F.array()),
                "is_hang": is_hang,
                "hang_note": F.when(is_hang & F.isnull("paired_uuid"), NO_PARTNER_NOTE),
            }
        )
        .drop("header", "dump")
    )


def summarize_details(documents: DataFrame) -> DataFrame:
    """Return one summary row per crash document."""
    return documents.selectExpr(
        "report_id",
        "uuid",
        "size(modules) AS module_count",
        "size(threads) AS thread_count",
        "size(flatten(filter(threads, thread -> thread.thread_num = crashing_thread).frames)) AS crashing_frames",
        "filter(addons, addon -> addon.is_outdated).addon_id AS outdated_addons",
        "bugs.bug_id AS bug_ids",
        "is_hang",
        "paired_uuid",
    )
