"""Jobs that export files to folders in the store for users and downstream systems."""

from collections.abc import Sequence
from datetime import date
from functools import partial
from urllib.parse import quote_plus

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.times import Days
from crashlens.operators import correlation_text, rates, sheets, stacks, symbols
from crashlens.operators.facts import OS_SHORT_NAMES
from crashlens.operators.reports import PRIVATE_COLUMNS, filter_submitted_on
from crashlens.plans.actions import run_concurrently
from crashlens.plans.scratch import materialize, scratch_scope
from crashlens.sources import exports, tables
from crashlens.sources.exports import ExportLayout, encode_folder_name
from crashlens.sources.filesystem import exists, glob_paths
from crashlens.sources.store import Store

RATE_LAYOUTS = ("rows", "by_version", "by_os")


def export_documents(
    store: Store, reports: DataFrame, folder: str, day: date | None = None
) -> None:
    """Write reports as JSON documents without the private columns, overwriting their date partitions."""
    documents = filter_submitted_on(reports, Days(day, day)).drop(*PRIVATE_COLUMNS)
    exports.write_json(documents, *exports.by_day(store.folder(folder), day))


def replace_documents(
    store: Store, reports: DataFrame, folder: str, days: set[date]
) -> None:
    """Overwrite the document partitions for `days` with these reports. A day with no reports is left empty."""
    with exports.replacing(
        store.spark, (store.folder(f"{folder}/report_date={day}") for day in days)
    ):
        export_documents(store, reports, folder)


def append_documents(store: Store, reports: DataFrame, folder: str) -> None:
    exports.write_json(
        reports.drop(*PRIVATE_COLUMNS),
        store.folder(folder),
        ExportLayout(["report_date"], append=True),
    )


def read_documents(store: Store, folder: str, schema: str) -> DataFrame:
    """Read exported documents, returning `report_date`, the columns in `schema`, and all top-level JSON `keys`."""
    parsed = store.spark.read.text(
        store.folder(folder), recursiveFileLookup=True
    ).select(
        F.regexp_extract("_metadata.file_path", "/report_date=([^/]+)/[^/]+$", 1)
        .cast("date")
        .alias("report_date"),
        F.from_json("value", schema).alias("fields"),
        F.json_object_keys("value").alias("keys"),
    )
    return parsed.select("report_date", "fields.*", "keys")


def publish_daily_extract(
    store: Store, extract: DataFrame, day: date | None = None
) -> None:
    """Write each day's private and public crash extracts as gzipped TSV files, sorted by submission time."""

    def write_extract(df: DataFrame, folder: str) -> None:
        target = exports.by_day(
            store.folder(folder), day, order=["submitted_at", "uuid_url"]
        )
        options = {
            "sep": "\t",
            "nullValue": r"\N",
            "emptyValue": "",
            "compression": "gzip",
        }
        exports.write_delimited(df, *target, columns=sheets.EXTRACT_COLUMNS, **options)

    run_concurrently(
        store.spark,
        lambda: write_extract(extract, "crash_extract/private"),
        lambda: write_extract(
            sheets.build_public_extract(extract), "crash_extract/public"
        ),
    )


def _list_published_module_folders(store: Store, reports: DataFrame) -> list[str]:
    """Return the partition folders that earlier runs wrote for the dates of these reports."""
    if not exists(store.spark, root := store.folder("module_lists")):
        return []
    days = reports.select("report_date").distinct().collect()
    return [
        folder
        for (day,) in days
        for folder in glob_paths(store.spark, root, f"report_date={day}/*/*")
    ]


def publish_module_lists(
    store: Store, reports: DataFrame, day: date | None = None
) -> DataFrame:
    """Write and return the modules per day, product and OS. Files are sorted; lines with a blank field are only counted."""
    fields = ["module_file", "debug_file", "debug_id"]
    reports = filter_submitted_on(reports, Days(day, day))
    module_counts = materialize(stacks.count_module_occurrences(reports))
    modules = module_counts.dropna(subset=fields).drop("lines")
    encoded = modules.withColumns(
        {name: encode_folder_name(name) for name in ("product", "os_name")}
    )
    target = exports.by_day(
        store.folder("module_lists"), day, ["product", "os_name"], fields
    )
    skip_reason = F.when(F.concat(*fields).isNull(), "blank field")
    with exports.replacing(store.spark, _list_published_module_folders(store, reports)):
        run_concurrently(
            store.spark,
            lambda: exports.write_text(encoded, F.concat_ws(",", *fields), *target),
            lambda: store.save_counts(
                "publish_module_list", module_counts, skip_reason, F.col("lines")
            ),
        )
    return modules


def publish_missing_symbols(store: Store, missing_symbols: DataFrame) -> None:
    """Overwrite the list of modules whose symbols can be fetched, sorted by crash count in descending order."""
    fetchable = missing_symbols.where("can_fetch").withColumn(
        "urgency", -F.col("crash_count")
    )
    layout = ExportLayout(order=["urgency", *symbols.MODULE_BUILD_KEY])
    exports.write_text(
        fetchable,
        F.concat_ws(",", *symbols.MODULE_BUILD_KEY),
        store.folder("missing_symbols"),
        layout,
    )


@scratch_scope()
def publish_details(store: Store, documents: DataFrame) -> None:
    """Upsert detail documents, replacing each report's earlier document even if it is in another date partition."""
    table = store[tables.CRASH_DETAILS]
    table.upsert(materialize(documents) if table.exists() else documents)


def publish_dashboards(store: Store, dashboards: DataFrame) -> None:
    """Overwrite all dashboards with one JSON document per product."""
    encoded = dashboards.withColumn("product", encode_folder_name("product_name"))
    exports.write_json(
        encoded, store.folder("dashboards"), ExportLayout(["product"], one_file=True)
    )


def publish_correlation_lines(store: Store, lines: DataFrame, day: date) -> str:
    """Overwrite the day's partition with one text file per product, version and report. Return the partition folder."""
    folder = store.folder(f"correlation_reports/report_date={day}")
    encoded = lines.withColumns(
        {name: encode_folder_name(name) for name in ("product", "version")}
    )
    formatted_line = F.concat(F.when(F.isnull("item"), "\n").otherwise(""), "line_text")
    layout = ExportLayout(
        correlation_text.FILE_KEY, correlation_text.LINE_ORDER, one_file=True
    )
    exports.write_text(encoded, formatted_line, folder, layout)
    return folder


def export_top_crashers(store: Store, df: DataFrame) -> DataFrame:
    """Write one CSV per version, sorted by rank, and return the rows read back from the files."""
    folder = store.folder("top_crashers")
    exports.write_delimited(
        df,
        folder,
        ExportLayout(["product_version_id"], ["current_rank"], one_file=True),
    )
    return (
        exports.read_delimited(store.spark, folder, df.schema)
        .select(*df.columns)
        .fillna({"signature": ""})
    )


def export_crash_rates(
    store: Store, daily_rates: DataFrame, catalog: DataFrame, layout: str = "rows"
) -> None:
    """Write the output of `compute_rates_by_type` as one CSV per product, sorted by date.

    Layout 'rows' has one row per day and version. 'by_version' has one row per day, with versions pivoted into column
    groups. 'by_os' requires rates broken down by OS, and pivots each OS into a column group.
    """
    if layout not in RATE_LAYOUTS:
        raise ValueError(
            f"unknown layout {layout!r}; choose from {', '.join(RATE_LAYOUTS)}"
        )
    folder = store.folder(f"crash_rates/{layout}")
    versions = catalog.select(
        "product_version_id", "product_name", "origin", "version_string"
    )
    enriched = daily_rates.join(versions, "product_version_id").withColumn(
        "product", encode_folder_name("product_name")
    )
    key_cols = ["report_date", "product_version_id", "origin", "version_string"]
    if layout != "by_version":
        if layout == "by_os":
            enriched = rates.pivot_rates(
                enriched, ["product", *key_cols], "os_short", OS_SHORT_NAMES
            )
        output = enriched.select(
            *key_cols, *enriched.drop(*key_cols, "product_name").columns
        )
        exports.write_delimited(
            output, folder, ExportLayout(["product"], key_cols, one_file=True)
        )
        return

    heading = F.format_string("%s (%s)", "version_string", "origin")

    def write_product(product: str, headings: Sequence[str]) -> None:
        product_rates = enriched.where(F.col("product_name") == product).withColumn(
            "heading", heading
        )
        pivoted = rates.pivot_rates(product_rates, ["report_date"], "heading", headings)
        exports.write_delimited(
            pivoted,
            f"{folder}/product={quote_plus(product)}",
            ExportLayout(order=["report_date"]),
        )

    # Each product has its own schema and needs a separate write. Collecting is safe: the catalog has one row per release.
    products = (
        versions.groupBy("product_name")
        .agg(F.sort_array(F.collect_set(heading)))
        .collect()
    )
    with exports.replacing(store.spark, glob_paths(store.spark, folder, "product=*")):
        run_concurrently(
            store.spark, *(partial(write_product, *product) for product in products)
        )
