"""Helpers for adding expensive columns and unioning DataFrames with different schemas."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, even if downstream filters reference them.

    Spark pushes a filter through a plain projection by inlining the expression, which would repeat the parsing.
    It cannot push a filter through a generator, so the values are produced by a single-row generator.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(
        *(name for name in rows.columns if name not in columns),
        F.inline(F.array(values))
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
