"""Top-N rows per group. Each task applies the limit before the shuffle, which reduces skew from large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SortOrder = Sequence[Column | str]

_NUM_SALTS = 256


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    limit: int,
    offset: int = 0,
) -> DataFrame:
    """Return up to `limit` rows per group after skipping the first `offset`, with their 1-based `list_position`."""
    if limit < 1 or offset < 0:
        raise ValueError(
            "the limit must be positive and the offset must not be negative"
        )
    max_position = offset + limit

    def take_top_rows(candidates_df: DataFrame, *salt_cols: Column) -> DataFrame:
        position = F.row_number().over(
            Window.partitionBy(*group_cols, *salt_cols).orderBy(*order)
        )
        return candidates_df.withColumn("list_position", position).where(
            F.col("list_position") <= max_position
        )

    if max_position >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Spark pushes down only small window group limits. For larger ones, take the top rows per salt first.
        df = take_top_rows(df, F.pmod(F.hash(*df.columns), _NUM_SALTS))
    return take_top_rows(df).where(F.col("list_position") > offset)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder = ()
) -> DataFrame:
    """Keep the first row for each key. Omit `order` only if rows with the same key are exact duplicates."""
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*(order or keys))
    )
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def top_n_with_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    sum_cols: Sequence[str],
    totals: Mapping[str, str],
    limit: int,
    offset: int = 0,
) -> DataFrame:
    """Sum `sum_cols` per item and return each group's top items by the first sum, breaking ties by ascending item.

    `totals` maps extra output columns to the sum columns they total over the whole group, before the limit. The
    group total is ranked as an extra row that always sorts first, so the input is scanned only once.
    """
    sums_df = df.groupingSets(
        [[*group_cols, item_col], list(group_cols)], *group_cols, item_col
    ).agg(
        F.grouping(item_col).alias("_is_total"),
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    order = [F.desc("_is_total"), F.desc(sum_cols[0]), F.asc_nulls_last(item_col)]
    group_window = Window.partitionBy(*group_cols).orderBy(*order)
    return (
        top_n_per_group(sums_df, group_cols, order, offset + limit + 1)
        .withColumns(
            {
                name: F.first(source_col).over(group_window)
                for name, source_col in totals.items()
            }
        )
        .withColumn("list_position", F.col("list_position") - 1)
        .where(F.col("list_position") > offset)
        .drop("_is_total")
    )
