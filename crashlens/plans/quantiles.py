"""Exact quantiles computed from a histogram, so that no task holds all the values of a group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.plans.joins import join_null_safe
from crashlens.plans.running import split_into_range_slices, with_running_sums


def summarize_values(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute `count`, `min`, `max`, `sum` and the named quantiles of a non-null column for each group.

    Quantile p of n sorted values is linearly interpolated at position p * (n + 1), clamped to [1, n].
    """
    histogram_df = split_into_range_slices(
        df.groupBy(*group_cols, value_col).agg(F.count("*").alias("_times")),
        group_cols,
        [value_col],
    )
    cumulative_df = with_running_sums(
        histogram_df, group_cols, [value_col], _last_position=F.col("_times")
    )
    group_sizes_df = histogram_df.groupBy(*group_cols).agg(
        F.sum("_times").alias("count")
    )

    def interpolate_quantile(p: float) -> Column:
        position = F.least(F.greatest(p * (F.col("count") + 1), F.lit(1)), "count")
        lower, upper = (
            F.min(
                F.when(F.col("_last_position") >= round_fn(position), F.col(value_col))
            )
            for round_fn in (F.floor, F.ceil)
        )
        return lower + (position - F.floor(position)) * (upper - lower)

    return (
        join_null_safe(cumulative_df, group_sizes_df, group_cols)
        .groupBy(*group_cols, "count")
        .agg(
            F.min(value_col).alias("min"),
            F.max(value_col).alias("max"),
            F.sum(F.col(value_col) * F.col("_times")).alias("sum"),
            *(interpolate_quantile(p).alias(name) for name, p in quantiles.items()),
        )
    )
