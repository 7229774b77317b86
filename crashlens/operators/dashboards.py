"""Build the data for a product's stability dashboard using only the daily fact tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.times import Days
from crashlens.operators import rates

_OS_RATE_COLUMNS = {
    "total_rate": None,
    "win_rate": "Win",
    "mac_rate": "Mac",
    "linux_rate": "Lin",
}
_KIND_RATE_COLUMNS = {
    "browser_rate": "crash_ratio",
    "oopp_rate": "oopp_ratio",
    "hang_browser_rate": "hang_browser_ratio",
    "hang_plugin_rate": "hang_plugin_ratio",
}
_CHART_POINT_KEY = ["product_version_id", "report_date"]


def _listed(*fields: Column | str) -> Column:
    """Collect a group's rows into an array of structs, sorted by `fields`.

    This is safe here because each group is no larger than a chart series or a top-N list.
    """
    return F.sort_array(F.collect_list(F.struct(*fields)))


def _explode_date_range(df: DataFrame, days: Days) -> DataFrame:
    return df.withColumn(
        "report_date", F.explode(F.sequence(F.lit(days.first), F.lit(days.last)))
    )


def build_daily_histories(
    top_crashers: DataFrame, signature_counts: DataFrame, days: Days
) -> DataFrame:
    """Expand each top crasher to one row per day with its `day_count`, filling missing days with zero."""
    join_key = [*_CHART_POINT_KEY, "signature"]
    counts = signature_counts.groupBy(*join_key).agg(
        F.sum("report_count").alias("day_count")
    )
    return (
        _explode_date_range(top_crashers, days)
        .join(counts, join_key, "left")
        .fillna({"day_count": 0})
    )


def build_chart_points(
    versions: DataFrame,
    crash_counts: DataFrame,
    active_users: DataFrame,
    histories: DataFrame,
    days: Days,
) -> DataFrame:
    """Build one row per version and day with its crash rates (null where data is missing) and top crasher counts.

    `versions` is a subset of the output of `with_current_version_flags`.
    """
    rate = F.col("crashes_per_100_users")
    os_rate_exprs = {
        name: F.when(F.col("os_short").eqNullSafe(os_short), rate)
        for name, os_short in _OS_RATE_COLUMNS.items()
    }
    rates_by_os = (
        rates.crash_rates(
            rates.join_crashes_with_users(crash_counts, active_users), versions
        )
        .groupBy(*_CHART_POINT_KEY)
        .agg(*(F.max(expr).alias(name) for name, expr in os_rate_exprs.items()))
    )
    rates_by_type = rates.compute_rates_by_type(
        crash_counts, active_users, versions
    ).select(
        *_CHART_POINT_KEY,
        *(
            (100 * F.col(ratio)).alias(name)
            for name, ratio in _KIND_RATE_COLUMNS.items()
        ),
    )
    top_crashers = histories.groupBy(*_CHART_POINT_KEY).agg(
        _listed("current_rank", "signature", "day_count").alias("top")
    )
    return (
        _explode_date_range(versions, days)
        .join(rates_by_os, _CHART_POINT_KEY, "left")
        .join(rates_by_type, _CHART_POINT_KEY, "left")
        .join(top_crashers, _CHART_POINT_KEY, "left")
        .select(
            *_CHART_POINT_KEY,
            "product_name",
            "version_string",
            "is_featured",
            *_OS_RATE_COLUMNS,
            *_KIND_RATE_COLUMNS,
            F.coalesce("top.signature", F.array()).alias("top_signatures"),
            F.coalesce("top.day_count", F.array()).alias("top_counts"),
        )
    )


def build_product_dashboards(
    chart_points: DataFrame, histories: DataFrame, top_changers: DataFrame
) -> DataFrame:
    """Build one nested row per product with its `versions` (including charts and top crashers) and `top_changers`."""
    version_id_col = "product_version_id"
    crasher_columns = ["current_rank", "signature", "crash_count", "crash_share"]
    top_crashers = (
        histories.groupBy(version_id_col, *crasher_columns)
        .agg(_listed("report_date", "day_count").alias("history"))
        .groupBy(version_id_col)
        .agg(_listed(*crasher_columns, "history").alias("top_crashers"))
    )
    top_changers_agg = _listed(*top_changers.drop("product_name").columns).alias(
        "top_changers"
    )
    return (
        chart_points.groupBy(
            "product_name", version_id_col, "version_string", "is_featured"
        )
        .agg(
            _listed("report_date", *_OS_RATE_COLUMNS, *_KIND_RATE_COLUMNS).alias(
                "chart"
            )
        )
        .join(top_crashers, version_id_col, "left")
        .withColumn("top_crashers", F.coalesce("top_crashers", F.array()))
        .groupBy("product_name")
        .agg(
            _listed(
                version_id_col, "version_string", "is_featured", "chart", "top_crashers"
            ).alias("versions")
        )
        .join(
            top_changers.groupBy("product_name").agg(top_changers_agg),
            "product_name",
            "left",
        )
        .withColumn("top_changers", F.coalesce("top_changers", F.array()))
    )
