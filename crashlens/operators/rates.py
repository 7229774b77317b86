"""Crash rates per active user. Submissions are sampled, so counts are scaled up by the throttle rate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.arrays import lookup_value
from crashlens.functions.ratios import ratio_or_zero
from crashlens.functions.times import ALL_DAYS, Days
from crashlens.operators.facts import CRASH_CODES, OS_SHORT_NAMES
from crashlens.plans.projection import union_all
from crashlens.plans.scratch import materialize

# Crash kinds included in each selection. 'any' counts only a hang's plugin report to avoid double counting.
CRASH_KINDS_BY_SELECTION = {
    "any": ("crash", "hang_plugin", "content", "oopp"),
    "crash": ("crash",),
    "hang": ("hang_browser", "hang_plugin"),
}
REPORT_TYPES = ("crash", "oopp", "hang_unique", "hang_browser", "hang_plugin")
SERIES_GROUP_COLUMNS = {"version": (), "os": ("os_short",), "kind": ("crash_kind",)}

_RATE_KEY = ["product_version_id", "report_date", "os_short"]


def _get_crash_kinds(selection: str) -> Sequence[str]:
    if selection not in CRASH_KINDS_BY_SELECTION:
        raise ValueError(
            f"unknown selection {selection!r}; choose from {', '.join(CRASH_KINDS_BY_SELECTION)}"
        )
    return CRASH_KINDS_BY_SELECTION[selection]


def _select_user_counts(active_users: DataFrame) -> DataFrame:
    return active_users.selectExpr(
        "product_version_id",
        "adu_date AS report_date",
        "left(os_family, 3) AS os_short",
        "user_count",
    )


def _with_sample_fraction(df: DataFrame, catalog: DataFrame) -> DataFrame:
    throttle = F.col("throttle").cast("double")
    df = df.join(
        catalog.select("product_version_id", "throttle"), "product_version_id", "left"
    )
    return df.withColumn(
        "sample_fraction", F.when(throttle > 0, throttle / 100).otherwise(1.0)
    ).drop("throttle")


def join_crashes_with_users(
    crash_counts: DataFrame,
    active_users: DataFrame,
    selection: str = "any",
    os_names: Sequence[str] = OS_SHORT_NAMES,
) -> DataFrame:
    """Return unscaled crash and user counts for each version, day and OS with crashes of the selected kinds."""
    codes = [CRASH_CODES[kind] for kind in _get_crash_kinds(selection)]
    return (
        crash_counts.where(
            F.col("crash_code").isin(codes) & F.col("os_short").isin(*os_names)
        )
        .groupBy(*_RATE_KEY)
        .agg(F.sum("crash_count").alias("crash_count"))
        .join(_select_user_counts(active_users), _RATE_KEY, "left")
        .fillna({"user_count": 0})
    )


def _with_rate(totals: DataFrame, catalog: DataFrame) -> DataFrame:
    return (
        _with_sample_fraction(totals, catalog)
        .withColumn("scaled_crashes", F.col("crash_count") / F.col("sample_fraction"))
        .withColumn(
            "crashes_per_100_users",
            ratio_or_zero(100 * F.col("scaled_crashes"), F.col("user_count")),
        )
        .drop("sample_fraction")
    )


def crash_rates(counts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute rates for each row of `join_crashes_with_users`, plus per-version rollups by day, by OS and overall."""
    version, day, os_short = _RATE_KEY
    totals = counts.groupingSets(
        [_RATE_KEY, [version, day], [version, os_short], [version]], *_RATE_KEY
    ).agg(
        F.sum("crash_count").alias("crash_count"),
        F.sum("user_count").alias("user_count"),
    )
    return _with_rate(totals, catalog)


def build_crash_rate_series(
    crash_counts: DataFrame,
    active_users: DataFrame,
    catalog: DataFrame,
    date_range: Days = ALL_DAYS,
    selection: str = "any",
    group_by: str = "version",
) -> DataFrame:
    """Build a daily crash rate time series for each version with crashes, optionally split by OS or crash kind.

    Each series has a point for every day in `date_range`; open bounds default to the first and last dates in the data.
    The rate is null on days without users, and 0 on days with users but no crashes.
    """
    if group_by not in SERIES_GROUP_COLUMNS:
        raise ValueError(
            f"cannot split a series by {group_by!r}; choose from {', '.join(SERIES_GROUP_COLUMNS)}"
        )
    kinds = _get_crash_kinds(selection)
    series_key = ["product_version_id", *SERIES_GROUP_COLUMNS[group_by]]
    crash_kind = lookup_value(
        {CRASH_CODES[kind]: kind for kind in kinds}, F.col("crash_code")
    )
    crashes = crash_counts.withColumn("crash_kind", crash_kind).where(
        "crash_kind IS NOT NULL"
    )
    users = _select_user_counts(active_users).where(
        F.col("os_short").isin(*OS_SHORT_NAMES)
    )
    if group_by == "kind":
        users = users.withColumn("crash_kind", F.explode(F.lit(list(kinds))))
    daily = materialize(
        union_all(crashes, users)
        .where(date_range.cover(F.col("report_date")))
        .groupBy(*series_key, "report_date")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("crash_count", "user_count")
            )
        )
    )
    min_date, max_date = daily.agg(F.min("report_date"), F.max("report_date")).first()
    dates = F.sequence(
        F.lit(date_range.first or min_date).cast("date"),
        F.lit(date_range.last or max_date).cast("date"),
    )
    spine = (
        daily.where("crash_count > 0")
        .select(*series_key)
        .distinct()
        .withColumn("report_date", F.explode(dates))
    )
    daily_rates = _with_rate(daily.where("user_count > 0"), catalog)
    return spine.join(daily_rates, spine.columns, "left").select(
        *spine.columns, "crashes_per_100_users"
    )


def compute_rates_by_type(
    crash_counts: DataFrame,
    active_users: DataFrame,
    catalog: DataFrame,
    report_types: Sequence[str] = REPORT_TYPES,
    by_os: bool = False,
) -> DataFrame:
    """Compute each report type's count and scaled per-user ratio by version, day and optionally OS.

    Each row also includes the user count and sample fraction.
    """
    keys = _RATE_KEY if by_os else _RATE_KEY[:2]
    is_known_os = F.col("os_short").isin(*OS_SHORT_NAMES)
    combined = union_all(crash_counts, _select_user_counts(active_users))
    sums = {"user_count": F.when(is_known_os, F.col("user_count"))}
    sums |= {
        f"{kind}_count": F.when(
            F.col("crash_code") == CRASH_CODES[kind], F.col("crash_count")
        )
        for kind in report_types
    }
    totals = (
        (combined.where(is_known_os) if by_os else combined)
        .groupBy(*keys)
        .agg(*(F.zeroifnull(F.sum(value)).alias(name) for name, value in sums.items()))
    )
    columns = []
    for kind in report_types:
        scaled_count = F.col(f"{kind}_count") / F.col("sample_fraction")
        columns += [
            f"{kind}_count",
            ratio_or_zero(scaled_count, F.col("user_count")).alias(f"{kind}_ratio"),
        ]
    return _with_sample_fraction(totals, catalog).select(
        *keys, "user_count", "sample_fraction", *columns
    )


def pivot_rates(
    rates: DataFrame, group_keys: Sequence[str], pivot_col: str, values: Sequence[str]
) -> DataFrame:
    """Pivot the output of `compute_rates_by_type` on `pivot_col`, with one set of measure columns per value."""
    measures = [
        name
        for name in rates.columns
        if name.endswith(("_count", "_ratio", "_fraction"))
    ]
    return (
        rates.groupBy(*group_keys)
        .pivot(pivot_col, list(values))
        .agg(*(F.max(name).alias(name) for name in measures))
    )
