"""Search crash reports, evaluating multiple named searches in a single scan."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.platforms import (
    PLATFORM_COUNT_COLUMNS,
    is_development_channel,
    platform_counts,
)
from crashlens.functions.text import all_of, any_of, empty_to_null, literal_pattern
from crashlens.functions.times import MICROS_PER_SECOND, as_utc
from crashlens.operators.matching import with_branch, with_feed_version
from crashlens.operators.reports import filter_submitted_between
from crashlens.plans.joins import join_null_safe
from crashlens.plans.ranking import top_n_per_group, top_n_with_totals
from crashlens.plans.running import with_row_numbers

DEFAULT_PERIOD = timedelta(days=7)

_COMPARISONS = {
    "exact": lambda text, term: text == term,
    "starts_with": lambda text, term: text.startswith(term),
    "contains": lambda text, term: text.contains(term),
    "like": lambda text, term: text.like(term),
}
_KIND_FILTERS = {"any": "true", "crash": "hangid IS NULL", "hang": "hangid IS NOT NULL"}
_PROCESS_FILTERS = {
    "any": "true",
    "browser": "process_type IS NULL",
    "plugin": "process_type = 'plugin'",
}
# Check the leading word boundary with a lookbehind after the term matches, which is much faster on long text.
_TEXT_MODE_PATTERNS = {
    "terms": r"{0}(?<!\w{0})(?!\w)",
    "contains": "{0}",
    "starts_with": r"\A{0}",
    "exact": r"\A{0}\z",
}


def _validate_choice(
    name: str, value: str, choices: Sequence[str] | Mapping[str, object]
) -> None:
    if value not in choices:
        raise ValueError(f"unknown {name} {value!r}; choose from {', '.join(choices)}")


@dataclass(frozen=True)
class TermFilter:
    """A case-sensitive match on any of `terms`. Terms are literal except in 'like' mode; 'is_null' takes no terms."""

    mode: str = "starts_with"
    terms: Sequence[str] = ()

    def __post_init__(self) -> None:
        _validate_choice("mode", self.mode, [*_COMPARISONS, "is_null"])

    def applied_to(self, column: str) -> Column:
        if self.mode == "is_null":
            return F.isnull(column)
        return any_of(
            _COMPARISONS[self.mode](F.col(column), term) for term in self.terms
        )


@dataclass(frozen=True)
class Criteria:
    """Report search criteria. Fields that are set are combined with AND, and values within a field with OR.

    `versions` are 'Product:version' names from the release feed, so betas are distinguished by build and reports
    from development channels are excluded. `reported_versions` are matched against the client-reported version.
    """

    start: datetime | None = None
    end: datetime | None = None
    products: Sequence[str] = ()
    versions: Sequence[str] = ()
    reported_versions: Sequence[str] = ()
    branches: Sequence[str] = ()
    os_names: Sequence[str] = ()
    builds: Sequence[str] = ()
    reasons: Sequence[str] = ()
    kind: str = "any"
    process: str = "any"
    signature: TermFilter | None = None

    def __post_init__(self) -> None:
        _validate_choice("kind", self.kind, _KIND_FILTERS)
        _validate_choice("process", self.process, _PROCESS_FILTERS)

    def period(self, as_of: datetime) -> tuple[datetime, datetime]:
        """Return the inclusive submission time range, which defaults to the last seven days and is capped at `as_of`."""
        end = min(as_utc(self.end or as_of), as_utc(as_of))
        return as_utc(self.start or end - DEFAULT_PERIOD), end

    def condition(self, as_of: datetime) -> Column:
        allowed_values = {
            "product": self.products,
            "version": self.reported_versions,
            "branch": self.branches,
            "os_name": self.os_names,
            "build": self.builds,
            "reason": self.reasons,
        }
        predicates = [
            F.col(column).isin(*values)
            for column, values in allowed_values.items()
            if values
        ]
        predicates += [F.col("date_processed").between(*self.period(as_of))]
        predicates += [
            F.expr(_KIND_FILTERS[self.kind]),
            F.expr(_PROCESS_FILTERS[self.process]),
        ]
        if self.versions:
            predicates += [
                F.concat("product_name", F.lit(":"), "version_string").isin(
                    *self.versions
                )
            ]
            predicates += [~is_development_channel(F.col("release_channel"))]
        if self.signature:
            predicates += [self.signature.applied_to("signature")]
        return all_of(predicates)


@dataclass(frozen=True)
class TextSearch:
    """A full-text search that is case-insensitive for ASCII letters.

    Mode 'terms' matches any term as a whole word. The other modes join the terms with spaces into one literal phrase.
    """

    terms: Sequence[str]
    fields: Sequence[str] = ("signature",)
    mode: str = "terms"

    def __post_init__(self) -> None:
        _validate_choice("mode", self.mode, _TEXT_MODE_PATTERNS)

    def condition(self) -> Column:
        phrase = " ".join(self.terms)
        search_terms = (
            re.findall(r"\w+", phrase, re.ASCII) if self.mode == "terms" else [phrase]
        )
        patterns = [
            "(?i)" + _TEXT_MODE_PATTERNS[self.mode].format(literal_pattern(term))
            for term in search_terms
        ]
        return any_of(
            F.col(field).rlike(pattern) for field in self.fields for pattern in patterns
        )


@dataclass(frozen=True)
class PluginSearch:
    field: str
    match: TermFilter

    def __post_init__(self) -> None:
        _validate_choice("field", self.field, ["plugin_name", "plugin_filename"])


def _explode_matching_searches(
    reports: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    search_names = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    return reports.withColumn("search_name", F.explode(search_names)).where(
        "search_name IS NOT NULL"
    )


def _filter_candidates(
    reports: DataFrame,
    catalog: DataFrame,
    searches: Sequence[Criteria],
    as_of: datetime,
) -> DataFrame:
    """Return reports that match any of the searches, joining the catalog only when the criteria require it."""
    starts, ends = zip(*(criteria.period(as_of) for criteria in searches), strict=True)
    candidates = filter_submitted_between(reports, min(starts), max(ends))
    if any(criteria.versions for criteria in searches):
        candidates = with_feed_version(candidates, catalog, how="left")
    if any(criteria.branches for criteria in searches):
        candidates = with_branch(candidates, catalog)
    return candidates.where(any_of(criteria.condition(as_of) for criteria in searches))


def filter_reports(
    reports: DataFrame, catalog: DataFrame, criteria: Criteria | None, as_of: datetime
) -> DataFrame:
    """Return reports that match `criteria`, or all reports if it is None."""
    return (
        _filter_candidates(reports, catalog, [criteria], as_of).select(*reports.columns)
        if criteria
        else reports
    )


def run_searches(
    reports: DataFrame,
    catalog: DataFrame,
    searches: Mapping[str, Criteria],
    as_of: datetime,
) -> DataFrame:
    """Return one row per report and matching search, identified by `search_name`."""
    candidates = _filter_candidates(reports, catalog, list(searches.values()), as_of)
    conditions = {
        name: criteria.condition(as_of) for name, criteria in searches.items()
    }
    return _explode_matching_searches(candidates, conditions).select(
        "search_name", *reports.columns
    )


def search_text(reports: DataFrame, searches: Mapping[str, TextSearch]) -> DataFrame:
    """Return one row per report and matching text search, identified by `search_name`."""
    return _explode_matching_searches(
        reports, {name: search.condition() for name, search in searches.items()}
    )


def search_plugins(
    reports: DataFrame, searches: Mapping[str, PluginSearch]
) -> DataFrame:
    """Count the plugin crashes that match each search, by signature and plugin."""
    conditions = {
        name: search.match.applied_to(search.field) for name, search in searches.items()
    }
    return (
        _explode_matching_searches(reports.where("process_type = 'plugin'"), conditions)
        .groupBy(
            "search_name",
            "signature",
            "plugin_name",
            "plugin_version",
            "plugin_filename",
        )
        .agg(F.count("*").alias("crash_count"), F.count("hangid").alias("hang_count"))
    )


def paginate_signatures(
    reports: DataFrame, limit: int = 100, offset: int = 0
) -> DataFrame:
    """Return a page of the most frequent signatures with their counts and the total number of signatures."""
    counts = reports.groupBy("signature").agg(
        F.count("*").alias("crash_count"),
        *platform_counts(),
        F.count("hangid").alias("hang_count"),
        F.count("process_type").alias("plugin_count"),
        F.lit(1).alias("signatures"),
    )
    count_columns = [
        "crash_count",
        *PLATFORM_COUNT_COLUMNS,
        "hang_count",
        "plugin_count",
    ]
    totals = {"total_signatures": "signatures"}
    page = top_n_with_totals(
        counts, [], "signature", [*count_columns, "signatures"], totals, limit, offset
    )
    return page.select("list_position", "signature", *count_columns, *totals)


def paginate_latest_reports(
    reports: DataFrame, duplicates: DataFrame, limit: int = 100, offset: int = 0
) -> DataFrame:
    """Return a page of reports per signature, newest first, with `install_time`, `duplicate_of` and `total_reports`."""
    install_micros = (
        F.unix_micros("client_crash_date")
        - F.col("install_age").cast("bigint") * MICROS_PER_SECOND
    )
    columns = ["date_processed", "product", "version", "install_time"]
    details = reports.withColumn(
        "install_time", F.timestamp_micros(install_micros)
    ).select("uuid", "signature", *columns)
    page = top_n_per_group(
        details, ["signature"], [F.desc("date_processed"), "uuid"], limit, offset
    )
    totals = reports.groupBy("signature").agg(F.count("*").alias("total_reports"))
    return (
        join_null_safe(page, totals, ["signature"])
        .join(duplicates.select("uuid", "duplicate_of"), "uuid", "left")
        .select(
            "uuid",
            "signature",
            "list_position",
            *columns,
            "duplicate_of",
            "total_reports",
        )
    )


def list_comments(reports: DataFrame) -> DataFrame:
    """Number each signature's comments by email, then crash time, so each user's comments are consecutive."""
    comments = reports.where("user_comments IS NOT NULL").select(
        "uuid",
        "signature",
        empty_to_null("email").alias("email"),
        "client_crash_date",
        "user_comments",
    )
    order_by = [
        F.asc_nulls_last(name) for name in ("email", "client_crash_date", "uuid")
    ]
    numbered = with_row_numbers(comments, ["signature"], order_by, "list_position")
    return numbered.select(
        "uuid",
        "signature",
        "list_position",
        "email",
        "client_crash_date",
        "user_comments",
    )


def with_scan_outcome(
    reports: DataFrame,
    product: str | None,
    version: str | None,
    os_name: str | None,
    os_version_prefix: str | None,
) -> DataFrame:
    """Add `outcome`: the name of the first filter a report fails, or 'kept'. Filters set to None are skipped."""
    filters = {
        "product": ("product", "exact", product),
        "version": ("version", "exact", version),
        "os": ("os_name", "exact", os_name),
        "os_version": ("os_version", "starts_with", os_version_prefix),
    }
    failures = [
        F.when(~TermFilter(mode, [term]).applied_to(column).eqNullSafe(True), name)
        for name, (column, mode, term) in filters.items()
        if term is not None
    ]
    return reports.withColumn("outcome", F.coalesce(*failures, F.lit("kept")))
