"""Running totals and row numbers over groups of any size.

A window sorts a whole group in one task. To avoid that, each group is range-partitioned into ordered slices: the
window runs within each slice, and the result is combined with the aggregate of all preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.plans.joins import join_null_safe
from crashlens.plans.ranking import SortOrder
from crashlens.plans.scratch import materialize

SLICE_COLUMN = "_slice"


def split_into_range_slices(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder
) -> DataFrame:
    """Range-partition `df` into evenly sized, numbered slices. Boundaries are sampled, so the result is materialized."""
    return materialize(
        df.repartitionByRange(*group_cols, *order).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        )
    )


def _with_running_aggregate(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    values: Mapping[str, Column],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    # This window sees only one row per slice of a group, and at most one group carries over into each slice.
    carry_cols = {name: f"_before_{name}" for name in values}
    preceding_slices = (
        Window.partitionBy(*group_cols)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_df = (
        sliced_df.groupBy(*group_cols, SLICE_COLUMN)
        .agg(
            *(
                aggregate(value).alias(carry_cols[name])
                for name, value in values.items()
            )
        )
        .withColumns(
            {
                name: aggregate(name).over(preceding_slices)
                for name in carry_cols.values()
            }
        )
        .dropna(how="all", subset=list(carry_cols.values()))
    )
    running_window = (
        Window.partitionBy(*group_cols, SLICE_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_df = sliced_df.withColumns(
        {name: aggregate(value).over(running_window) for name, value in values.items()}
    )
    return (
        join_null_safe(partial_df, carry_df, [*group_cols, SLICE_COLUMN], "left")
        .withColumns(
            {
                name: combine(F.col(name), F.col(carry_col))
                for name, carry_col in carry_cols.items()
            }
        )
        .drop(SLICE_COLUMN, *carry_cols.values())
    )


def with_running_sums(
    sliced_df: DataFrame, group_cols: Sequence[str], order: SortOrder, **values: Column
) -> DataFrame:
    """Add the running sum of each value within its group, including the current row."""
    return _with_running_aggregate(
        sliced_df,
        group_cols,
        order,
        values,
        F.sum,
        lambda partial, carry: partial + F.zeroifnull(carry),
    )


def with_running_maxima(
    sliced_df: DataFrame, group_cols: Sequence[str], order: SortOrder, **values: Column
) -> DataFrame:
    """Add the running maximum of each value within its group, including the current row."""
    return _with_running_aggregate(
        sliced_df, group_cols, order, values, F.max, F.greatest
    )


def with_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    output_col: str,
    data_type: str = "int",
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group."""
    numbered_df = with_running_sums(
        split_into_range_slices(df, group_cols, order),
        group_cols,
        order,
        **{output_col: F.lit(1)},
    )
    return numbered_df.withColumn(output_col, F.col(output_col).cast(data_type))


def with_next_ids(
    new_df: DataFrame, existing_df: DataFrame, id_col: str, order: SortOrder
) -> DataFrame:
    """Assign sequential IDs to new rows, starting after the maximum existing ID."""
    max_id = existing_df.agg(F.max(id_col)).first()[0] or 0
    return with_row_numbers(new_df, [], order, id_col, "bigint").withColumn(
        id_col, F.col(id_col) + max_id
    )
