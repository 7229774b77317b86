"""Top crasher rankings and trends, computed from the daily signature counts and the window counts."""

from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.platforms import (
    OS_FAMILIES,
    PLATFORM_COUNT_COLUMNS,
    dominant_platform,
)
from crashlens.functions.times import (
    Days,
    as_utc,
    step_to_timestamp,
    steps_since_origin,
)
from crashlens.plans.joins import join_lookup
from crashlens.plans.ranking import top_n_per_group, top_n_with_totals
from crashlens.plans.scratch import materialize

# A signature whose rank changes by less than this is classified as static.
SIGNIFICANT_RANK_CHANGE = 5

_COUNT_COLUMNS = ("crash_count", *PLATFORM_COUNT_COLUMNS, "hang_count", "plugin_count")


def _rank_signatures(
    facts_df: DataFrame, group_cols: list[str], limit: int
) -> DataFrame:
    """Return the top signatures per group, with a zero-based rank and their share of the group's total crashes."""
    plugin_count = F.when(
        F.lower("process_type") == "plugin", F.col("report_count")
    ).otherwise(0)
    measures_df = facts_df.withColumns(
        {"crash_count": F.col("report_count"), "plugin_count": plugin_count}
    )
    top_df = top_n_with_totals(
        measures_df,
        group_cols,
        "signature",
        _COUNT_COLUMNS,
        {"list_total": "crash_count"},
        limit,
    )
    return top_df.selectExpr(
        *group_cols,
        "signature",
        "list_position - 1 AS current_rank",
        *_COUNT_COLUMNS,
        "crash_count / list_total AS crash_share",
    )


def top_crashers(facts_df: DataFrame, days: Days, limit: int = 100) -> DataFrame:
    """Return each version's top signatures per lower-cased process type, and across all types (null type)."""
    exploded_df = facts_df.where(days.cover(F.col("report_date"))).withColumn(
        "list_type", F.explode(F.array(F.lower("process_type"), F.lit(None)))
    )
    return (
        _rank_signatures(exploded_df, ["product_version_id", "list_type"], limit)
        .withColumnRenamed("list_type", "process_type")
        .withColumn("dominant_os", dominant_platform(OS_FAMILIES))
    )


def get_latest_fact_dates(facts_df: DataFrame, as_of_date: date) -> dict[int, date]:
    """Return each catalog version's latest date with facts, on or before `as_of_date`."""
    filtered_df = facts_df.where(F.col("report_date") <= as_of_date)
    return dict(
        filtered_df.groupBy("product_version_id").agg(F.max("report_date")).collect()
    )


def select_comparison_periods(
    facts_df: DataFrame, period_ends: Mapping[int, date], period_days: int
) -> DataFrame:
    """Filter facts to the period ending on each version's `period_end` (`periods_back` 0) and the previous one (1).

    The end dates are inlined as literals, so Spark filters out all other days before aggregating signatures.
    """
    if period_days < 1:
        raise ValueError("a period must have at least one day")
    map_entries_sql = ", ".join(
        f"{version}L, DATE '{day}'" for version, day in sorted(period_ends.items())
    )
    return (
        facts_df.withColumn(
            "period_end",
            F.expr(
                f"cast(map({map_entries_sql}) AS map<bigint, date>)[product_version_id]"
            ),
        )
        .withColumn(
            "periods_back",
            F.floor(F.datediff("period_end", "report_date") / period_days),
        )
        .where("periods_back IN (0, 1)")
    )


def top_crasher_trends(
    facts_df: DataFrame,
    period_ends: Mapping[int, date],
    period_days: int = 7,
    limit: int = 100,
) -> DataFrame:
    """Compare each version's top signatures in the period ending on its `get_latest_fact_dates` date to the prior one."""
    periods_df = select_comparison_periods(facts_df, period_ends, period_days)
    ranked_df = _rank_signatures(
        periods_df, ["product_version_id", "period_end", "periods_back"], limit
    )
    period_window = Window.partitionBy("product_version_id", "signature").orderBy(
        "periods_back"
    )
    rank_change = F.col("previous_rank") - F.col("current_rank")
    trend = (
        F.when(rank_change.isNull(), "new")
        .when(F.abs(rank_change) < SIGNIFICANT_RANK_CHANGE, "static")
        .when(rank_change > 0, "up")
    )
    return (
        ranked_df.withColumn(
            "previous_rank", F.lead("current_rank").over(period_window)
        )
        .withColumn("previous_share", F.lead("crash_share").over(period_window))
        .where("periods_back = 0")
        .select(
            "product_version_id",
            "signature",
            "period_end",
            "crash_count",
            "current_rank",
            F.col("crash_share").alias("current_share"),
            "previous_rank",
            "previous_share",
            rank_change.alias("rank_change"),
            (F.col("crash_share") - F.col("previous_share")).alias("share_change"),
            trend.otherwise("down").alias("trend"),
            *PLATFORM_COUNT_COLUMNS,
        )
    )


def top_changers(
    trends_df: DataFrame, catalog_df: DataFrame, limit: int = 15
) -> DataFrame:
    """Return the signatures with the largest rank gains and drops per version, and per product (null version)."""
    product_col = "product_name"
    version_col = "product_version_id"
    changed_df = (
        trends_df.join(catalog_df.select(version_col, product_col), version_col)
        .withColumn(
            "versions",
            F.count_if(F.col("current_rank") == 0).over(
                Window.partitionBy(product_col)
            ),
        )
        .where("rank_change != 0")
    )
    version_count = F.when(F.grouping(version_col) == 1, F.max("versions")).otherwise(1)
    changes_df = (
        changed_df.groupingSets(
            [[product_col, version_col, "signature"], [product_col, "signature"]],
            product_col,
            version_col,
            "signature",
        )
        .agg(
            F.sum("rank_change").cast("int").alias("rank_change"),
            F.ceil(F.sum("current_rank") / version_count)
            .cast("int")
            .alias("current_rank"),
        )
        .where("rank_change != 0")
        .withColumn("direction", F.expr("if(rank_change > 0, 'up', 'down')"))
    )
    order_by = [F.abs("rank_change").desc(), "current_rank", "signature"]
    return top_n_per_group(
        changes_df, [product_col, version_col, "direction"], order_by, limit
    ).select(
        product_col,
        version_col,
        "direction",
        "list_position",
        "signature",
        "rank_change",
        "current_rank",
    )


def signature_rankings(facts_df: DataFrame) -> DataFrame:
    """Compute daily dense ranks across all versions: overall, by process type, by channel and by both.

    Ranks are computed over each day's distinct counts and joined back. N reports have fewer than sqrt(2N) distinct
    counts, so the window partitions stay small regardless of the number of signatures.
    """
    key_cols = ["report_date", "product_version_id", "signature"]
    breakdowns = [[], ["process_type"], ["channel"], ["process_type", "channel"]]
    ranking_level = F.lit(["both", "process_type", "channel", "all"])[
        F.grouping_id().cast("int")
    ]
    counts_df = facts_df.groupingSets(
        [key_cols + breakdown for breakdown in breakdowns], *key_cols, *breakdowns[-1]
    ).agg(
        ranking_level.alias("ranking_level"),
        F.sum("report_count").alias("report_count"),
    )
    counts_df = materialize(counts_df)
    join_keys = ["report_date", "ranking_level", "report_count"]
    ranking_window = Window.partitionBy("report_date", "ranking_level")
    ranks_df = (
        counts_df.groupBy(*join_keys)
        .count()
        .withColumn(
            "daily_rank",
            F.dense_rank().over(ranking_window.orderBy(F.desc("report_count"))),
        )
        .withColumn(
            "total_reports",
            F.sum(F.col("report_count") * F.col("count")).over(ranking_window),
        )
    )
    return join_lookup(counts_df, ranks_df, join_keys, "signature").select(
        "report_date",
        "ranking_level",
        *key_cols[1:],
        *breakdowns[-1],
        "report_count",
        "daily_rank",
        "total_reports",
    )


def signature_history(
    window_counts_df: DataFrame, end: datetime, duration: timedelta, num_buckets: int
) -> DataFrame:
    """Return each signature's share of its version's crashes in equal time buckets up to `end`, zero where absent."""
    if num_buckets < 1:
        raise ValueError("a history needs at least one step")
    start = as_utc(end) - duration
    bucket_width = duration / num_buckets
    counts_df = (
        window_counts_df.where(
            (F.col("window_end") > start) & (F.col("window_end") <= as_utc(end))
        )
        .withColumn(
            "bucket",
            F.least(
                steps_since_origin("window_end", start, bucket_width),
                F.lit(num_buckets),
            ),
        )
        .groupBy("product_version_id", "signature", "bucket")
        .agg(F.sum("crash_count").alias("crash_count"))
    )

    def collect_bucket_counts(df: DataFrame, *keys: str, output_col: str) -> DataFrame:
        counts_by_bucket = F.map_from_entries(
            F.collect_list(F.struct("bucket", "crash_count"))
        )
        return df.groupBy(*keys).agg(counts_by_bucket.alias(output_col))

    totals_df = counts_df.groupBy("product_version_id", "bucket").agg(
        F.sum("crash_count").alias("crash_count")
    )
    crash_count = F.zeroifnull(F.try_element_at("own", "bucket"))
    return (
        collect_bucket_counts(
            counts_df, "product_version_id", "signature", output_col="own"
        )
        .join(
            collect_bucket_counts(totals_df, "product_version_id", output_col="totals"),
            "product_version_id",
        )
        .select("*", F.explode("totals").alias("bucket", "bucket_total"))
        .select(
            "product_version_id",
            "signature",
            step_to_timestamp(F.col("bucket"), start, bucket_width).alias("bucket_end"),
            crash_count.alias("crash_count"),
            "bucket_total",
            (crash_count / F.col("bucket_total")).alias("crash_share"),
        )
    )


def signature_daily_history(facts_df: DataFrame, days: Days) -> DataFrame:
    """Return each signature's daily crash count and share of its total over `days`, numbered newest first."""
    signature_window = Window.partitionBy("signature")
    return (
        facts_df.where(days.cover(F.col("report_date")))
        .groupBy("signature", "report_date")
        .agg(F.sum("report_count").alias("crash_count"))
        .withColumn(
            "crash_share",
            F.col("crash_count") / F.sum("crash_count").over(signature_window),
        )
        .withColumn(
            "list_position",
            F.row_number().over(signature_window.orderBy(F.desc("report_date"))),
        )
    )
