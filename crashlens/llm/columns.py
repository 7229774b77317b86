"""Column helpers for DataFrames that may carry arbitrary caller-defined columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.plans.joins import broadcast_if_measured_small


def text_or_empty(column_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column_name).cast("string"), F.lit(""))


def text_bytes(column_name: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating nulls as empty."""
    return text_or_empty(column_name).cast("binary").alias(column_name)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def row_key() -> Column:
    """Hash a document's id and text into a 128-bit key that distinguishes rows even with duplicate or null ids."""
    return F.struct(
        F.xxhash64("doc_id").alias("of_id"),
        F.xxhash64(text_or_empty()).alias("of_text"),
    )


def join_by_row_key(
    docs: DataFrame, values_df: DataFrame, column_name: str
) -> DataFrame:
    """Left join one (row key, value) pair per document as `column_name`. Unmatched documents get null."""
    join_key = unique_column_name(docs, f"{column_name}_key")
    lookup_df = broadcast_if_measured_small(values_df.toDF(join_key, column_name))
    return docs.join(lookup_df, row_key() == F.col(join_key), "left").drop(join_key)
