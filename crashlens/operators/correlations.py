"""Find the modules, add-ons and CPU types that correlate with a crash.

Within a population (usually one product, version and OS), reports are grouped into crash groups by signature and
reason. An item is suspect when its share of a group exceeds its share of the whole population; the difference is
called the gap. The comparison functions read the output of `count_items_by_group` or `roll_up_daily_counts` several
times, so it should be materialized first.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions import stack_text
from crashlens.functions.arrays import distinct_structs
from crashlens.functions.ratios import fraction_sort_key, wide
from crashlens.functions.text import has_content, null_to_empty
from crashlens.functions.times import ALL_DAYS, Days
from crashlens.operators.reports import with_report_date
from crashlens.plans.joins import broadcast_if_small
from crashlens.plans.projection import union_all
from crashlens.plans.ranking import top_n_per_group

POPULATION_KEY = ["product", "version", "os_name"]
GROUP_KEY = [*POPULATION_KEY, "crash_group"]
DAILY_POPULATION_KEY = ["report_date", "os_name"]
ITEM_KEY = ["kind", "item", "item_version"]
SHARE_COLUMNS = ["group_with", "group_total", "os_with", "os_total"]
NO_SIGNATURE_GROUP = "(no signature)"
MIN_CRASHES = 10
MIN_GAP = Fraction(1, 20)


@dataclass(frozen=True)
class CountConfig:
    """Options for counting items.

    `kinds` selects the item types to count, and `versions` adds per-version counts. `condense` strips a trailing @0x
    address from signatures. `by_os_version` splits every OS except Linux by version.
    """

    kinds: Sequence[str] = ("cpu", "module", "addon")
    versions: bool = True
    condense: bool = False
    by_os_version: bool = False


@dataclass(frozen=True)
class CorrelationScope:
    """The date range to compare, the minimum report count per group, and the minimum gap for a suspect item."""

    first_day: date | None = None
    last_day: date | None = None
    min_crashes: int = MIN_CRASHES
    min_gap: float = float(MIN_GAP)

    @property
    def days(self) -> Days:
        return Days(self.first_day, self.last_day)

    @property
    def gap(self) -> Fraction:
        """`min_gap` as an exact fraction, rounded to six decimal places."""
        return Fraction(f"{self.min_gap:.6f}")


DEFAULT_COUNT_CONFIG = CountConfig()
DEFAULT_SCOPE = CorrelationScope()


def _item_struct(
    kind: str, item: Column | None = None, version: Column | None = None
) -> Column:
    fields = zip(ITEM_KEY, (kind, item, version), strict=True)
    return F.struct(
        *(F.lit(value).cast("string").alias(name) for name, value in fields)
    )


def _module_versions(header: Column, files: Column) -> Column:
    """Return a report's distinct module versions. Only Windows modules have one; other systems use the debug ID."""
    declared_versions, debug_ids = (
        stack_text.module_values(header, field)
        for field in ("module_version", "debug_id")
    )
    versions = F.when(F.col("os_name").startswith("Win"), declared_versions).otherwise(
        debug_ids
    )
    return distinct_structs(
        F.zip_with(
            files, versions, lambda file, version: _item_struct("module", file, version)
        )
    )


def _addon_versions(addons: Column) -> Column:
    addons_with_id = F.filter(addons, lambda addon: addon["addon_id"].isNotNull())
    return distinct_structs(
        F.transform(
            addons_with_id,
            lambda addon: _item_struct(
                "addon", addon["addon_id"], null_to_empty(addon["addon_version"])
            ),
        )
    )


def _entries(config: CountConfig) -> Column:
    """Return the items to count for a report, deduplicated within the row so that a row count is a report count."""
    header = F.col("header")
    files = F.col("files")
    addons = F.coalesce("addons", F.array())
    names_by_kind = {
        "cpu": F.array(stack_text.cpu_kind(header)),
        "module": files,
        "addon": addons["addon_id"],
    }

    def build_unversioned_items(kind: str) -> Column:
        return F.transform(
            F.array_distinct(F.array_compact(names_by_kind[kind])),
            lambda name: _item_struct(kind, name),
        )

    item_arrays = [
        F.array(_item_struct("crash")),
        *map(build_unversioned_items, config.kinds),
    ]
    if config.versions:
        versions_by_kind = {
            "module": _module_versions(header, files),
            "addon": _addon_versions(addons),
        }
        item_arrays += [
            entries
            for kind, entries in versions_by_kind.items()
            if kind in config.kinds
        ]
    return F.concat(*item_arrays)


def _explode_report_items(reports: DataFrame, config: CountConfig) -> DataFrame:
    signature = F.col("signature")
    os_name = F.col("os_name")
    display_signature = (
        F.regexp_replace(signature, r"@0x[0-9a-fA-F]+\z", "")
        if config.condense
        else signature
    )
    crash_group = F.when(
        has_content(signature),
        F.concat_ws("|", display_signature, F.coalesce("reason", F.lit("null"))),
    )
    if config.by_os_version:
        os_name = F.when(os_name == "Linux", os_name).otherwise(
            F.concat_ws(" ", os_name, "os_version")
        )
    enriched = with_report_date(reports.where("os_name IS NOT NULL")).withColumns(
        {
            "crash_group": crash_group.otherwise(NO_SIGNATURE_GROUP),
            "os_name": os_name,
            "header": stack_text.extract_header("dump"),
        }
    )
    with_files = enriched.withColumn("files", stack_text.module_files(F.col("header")))
    return with_files.select("report_date", *GROUP_KEY, F.inline(_entries(config)))


def count_items_by_day(
    reports: DataFrame, config: CountConfig = DEFAULT_COUNT_CONFIG
) -> DataFrame:
    """Count the reports containing each item, per day and crash group.

    Kind 'crash' counts all reports. A null `crash_group` marks the total across groups, and a null `item_version`
    matches any version.
    """
    keys = ["report_date", *GROUP_KEY, *ITEM_KEY]
    subtotal_keys = [key for key in keys if key != "crash_group"]
    # Grouping sets aggregate both levels in the stage that scans the reports, so each count is shuffled only once.
    items = _explode_report_items(reports, config)
    return items.groupingSets([keys, subtotal_keys], *keys).agg(
        F.count("*").alias("crash_count")
    )


def count_items_by_group(
    reports: DataFrame,
    config: CountConfig = DEFAULT_COUNT_CONFIG,
    population: Sequence[str] = POPULATION_KEY,
) -> DataFrame:
    """Count the reports containing each item, per population and crash group."""
    items = _explode_report_items(reports, config)
    return items.groupBy(*population, "crash_group", *ITEM_KEY).agg(
        F.count("*").alias("crash_count")
    )


def roll_up_daily_counts(daily_counts: DataFrame, days: Days = ALL_DAYS) -> DataFrame:
    """Roll up stored `count_items_by_day` output to match `count_items_by_group`, without reading any stack text."""
    counts_in_range = daily_counts.where(
        days.cover(F.col("report_date")) & F.isnotnull("crash_group")
    )
    return counts_in_range.groupBy(*GROUP_KEY, *ITEM_KEY).agg(
        F.sum("crash_count").alias("crash_count")
    )


def _get_population_columns(counts: DataFrame) -> list[str]:
    """Return the columns that identify a population in `counts`."""
    return counts.drop("crash_group", *ITEM_KEY, "crash_count").columns


def _sum_baseline_counts(
    counts: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    return counts.groupBy(*_get_population_columns(counts), *keys).agg(
        F.sum("crash_count").alias(output_col)
    )


def filter_large_groups(counts: DataFrame, min_crashes: int = MIN_CRASHES) -> DataFrame:
    """Return the groups with at least `min_crashes` reports. `os_total` still includes the smaller groups."""
    group_sizes = counts.where("kind = 'crash'")
    population_key = _get_population_columns(counts)
    large_groups = group_sizes.where(F.col("crash_count") >= min_crashes)
    group_totals = large_groups.selectExpr(
        *population_key, "crash_group", "crash_count AS group_total"
    )
    return group_totals.join(
        _sum_baseline_counts(group_sizes, [], "os_total"), population_key
    )


def gap_fraction() -> tuple[Column, Column]:
    """Return the exact numerator and denominator of the gap. The denominator is constant within a group."""
    numerator = wide("group_with") * wide("os_total") - wide("os_with") * wide(
        "group_total"
    )
    return numerator, wide("group_total") * wide("os_total")


def find_suspect_items(
    counts: DataFrame, min_crashes: int = MIN_CRASHES, min_gap: Fraction = MIN_GAP
) -> DataFrame:
    """Find modules and add-ons whose share of a large group exceeds their population share by at least `min_gap`."""
    items = counts.where("kind IN ('module', 'addon') AND item_version IS NULL").drop(
        "item_version"
    )
    population_key = _get_population_columns(counts)
    group_key = [*population_key, "crash_group"]
    numerator, denominator = gap_fraction()
    return (
        items.withColumnRenamed("crash_count", "group_with")
        .join(filter_large_groups(counts, min_crashes), group_key)
        .join(
            _sum_baseline_counts(items, ["kind", "item"], "os_with"),
            [*population_key, "kind", "item"],
        )
        .where(numerator * min_gap.denominator >= denominator * min_gap.numerator)
        .selectExpr(
            *group_key,
            "kind",
            "item",
            *SHARE_COLUMNS,
            "group_with / group_total - os_with / os_total AS gap",
        )
    )


def with_addon_details(items: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add `addon_name`, `addon_url` and `latest_version`. The local list takes precedence over the add-on site."""
    details = F.expr(
        "struct(title AS addon_name, url AS addon_url, entry_version AS latest_version)"
    )
    addon_lookup = (
        lookups.where("kind IN ('addon_local', 'addon_site')")
        .groupBy(F.col("entry").alias("item"))
        .agg(F.max_by(details, F.col("kind") == "addon_local").alias("details"))
        .selectExpr("'addon' AS kind", "item", "details")
    )
    return items.join(
        broadcast_if_small(addon_lookup), ["kind", "item"], "left"
    ).select(*items.columns, "details.*")


def compute_version_breakdown(
    counts: DataFrame, suspects: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Compute group and population shares for each version of a suspect item.

    Versions that occur in the population but not in the group are included with a group count of zero.
    """
    versions = counts.where("item_version IS NOT NULL")
    population_key = _get_population_columns(counts)
    group_key = [*population_key, "crash_group"]
    debug_id_lookup = lookups.where("kind = 'mac_debug_id'").selectExpr(
        "entry AS item_version", "title"
    )
    description = F.when(
        (F.col("kind") == "module") & F.col("os_name").startswith("Mac OS X"),
        F.col("title"),
    )
    baseline_counts = _sum_baseline_counts(versions, ITEM_KEY, "os_with").join(
        broadcast_if_small(debug_id_lookup), "item_version", "left"
    )
    return (
        suspects.drop("group_with", "os_with")
        .join(baseline_counts, [*population_key, "kind", "item"])
        .join(versions, [*group_key, *ITEM_KEY], "left")
        .withColumn("group_with", F.zeroifnull("crash_count"))
        .select(*group_key, *ITEM_KEY, *SHARE_COLUMNS, description.alias("description"))
    )


def compute_cpu_shares(counts: DataFrame, min_crashes: int = MIN_CRASHES) -> DataFrame:
    """Compute group and population shares for each large group and CPU type.

    CPU types that occur in the population but not in the group are included with a group count of zero.
    """
    population_key = _get_population_columns(counts)
    group_key = [*population_key, "crash_group"]
    cpus = counts.where("kind = 'cpu'")
    return (
        filter_large_groups(counts, min_crashes)
        .join(_sum_baseline_counts(cpus, ["item"], "os_with"), population_key)
        .join(cpus, [*group_key, "item"], "left")
        .withColumn("group_with", F.zeroifnull("crash_count"))
        .select(*group_key, "item", *SHARE_COLUMNS)
        .selectExpr(
            "*",
            "group_with / group_total AS group_share",
            "os_with / os_total AS os_share",
        )
    )


def get_top_correlates(
    counts: DataFrame,
    top_n: int = 300,
    crash_threshold: int = MIN_CRASHES,
    min_gap: Fraction = MIN_GAP,
) -> DataFrame:
    """Return the most common CPU type and the top suspect module and add-on for each population's largest groups.

    Only groups with strictly more than `crash_threshold` reports are considered.
    """
    largest_first = [F.desc("group_total"), "crash_group"]
    groups = top_n_per_group(
        filter_large_groups(counts, crash_threshold + 1),
        POPULATION_KEY,
        largest_first,
        top_n,
    )
    suspects = find_suspect_items(counts, crash_threshold + 1, min_gap).withColumn(
        "strength", gap_fraction()[0]
    )
    cpus = counts.where("kind = 'cpu'").withColumn("strength", wide("crash_count"))
    candidates = union_all(suspects, cpus).drop("group_total")

    def select_top_item(kind: str) -> Column:
        return F.min(
            F.when(F.col("kind") == kind, F.struct(-F.col("strength"), "item", "gap"))
        ).alias(kind)

    return (
        groups.select(*GROUP_KEY, "group_total")
        .join(candidates, GROUP_KEY, "left")
        .groupBy(*GROUP_KEY, "group_total")
        .agg(*map(select_top_item, ("cpu", "module", "addon")))
        .selectExpr(
            *GROUP_KEY,
            "group_total",
            "cpu.item AS top_cpu",
            "module.item AS top_module",
            "module.gap AS module_gap",
            "addon.item AS top_addon",
            "addon.gap AS addon_gap",
        )
    )


def summarize_suspect_history(
    tested_groups: DataFrame, suspects: DataFrame
) -> DataFrame:
    """Summarize when and how often each item was flagged as suspect, along with its peak gap.

    The inputs are the per-day outputs of `filter_large_groups` and `find_suspect_items`.
    """
    group_key = ["os_name", "crash_group"]
    gap = F.expr("group_with / group_total - os_with / os_total")
    peak = F.max_by(
        F.struct(gap.alias("gap"), "report_date"),
        F.struct(fraction_sort_key(*gap_fraction()), -F.unix_date("report_date")),
    )
    return (
        suspects.groupBy(*group_key, "kind", "item")
        .agg(
            F.count("*").alias("days_flagged"),
            F.min("report_date").alias("first_flagged"),
            F.max("report_date").alias("last_flagged"),
            peak.alias("peak"),
        )
        .join(
            tested_groups.groupBy(*group_key).agg(F.count("*").alias("days_tested")),
            group_key,
        )
        .selectExpr(
            *group_key,
            "kind",
            "item",
            "days_tested",
            "days_flagged",
            "first_flagged",
            "last_flagged",
            "peak.gap AS peak_gap",
            "peak.report_date AS peak_date",
        )
    )


def split_crash_group(crash_group: Column) -> tuple[Column, Column]:
    """Split a crash group into signature and reason; both are null if it contains no '|'.

    Splitting on the last '|' keeps compound signatures intact.
    """
    has_reason = crash_group.contains("|")
    signature = F.regexp_extract(crash_group, r"(?s)\A(.*)\|", 1)
    return F.when(has_reason, signature), F.when(
        has_reason, F.substring_index(crash_group, "|", -1)
    )
