"""Join helpers for small tables, nullable keys and skewed keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.plans.scratch import materialize

BROADCAST_THRESHOLD_KEY = "spark.crashlens.broadcastBytes"
MAX_PUSHDOWN_KEYS = 1000

_DEFAULT_BROADCAST_BYTES = 8 * 2**20
_NUM_SALTS = 64  # One bit per salt in a bigint bitmask
_SIEVE_WORDS = 2**18


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_THRESHOLD_KEY, str(_DEFAULT_BROADCAST_BYTES))
    )


def _has_small_source(df: DataFrame) -> bool:
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    size_bytes = sum(
        sources.apply(i).computeStats().sizeInBytes() for i in range(sources.size())
    )
    return size_bytes <= _get_broadcast_threshold(df)


def fits_broadcast(materialized_df: DataFrame) -> bool:
    """Check whether a materialized table fits the broadcast threshold uncompressed. Scans only if its files do."""
    if not _has_small_source(materialized_df):
        return False
    row_bytes = F.octet_length(F.struct("*").cast("string")) + 8 * len(
        materialized_df.columns
    )
    return (
        materialized_df.agg(F.sum(row_bytes)).first()[0] or 0
    ) <= _get_broadcast_threshold(materialized_df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a table of bounded size, such as the catalog, if its sources are small.

    This avoids a skewed shuffle of the large side, even when automatic broadcast joins are disabled. File sizes are
    unreliable for tables that grow with the data: use `broadcast_if_measured_small` or `join_lookup` for those.
    """
    return F.broadcast(df) if _has_small_source(df) else df


def broadcast_if_measured_small(df: DataFrame) -> DataFrame:
    """Materialize `df`, then hint a broadcast join if it is small uncompressed, or a sort-merge join otherwise."""
    materialized_df = materialize(df)
    return materialized_df.hint(
        "broadcast" if fits_broadcast(materialized_df) else "merge"
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on null-safe key equality. The key columns come from the left side."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def split_by_candidate_keys(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows that may match a key in `keys_df` and rows that definitely do not.

    `keys_df` has a subset of the columns of `df`, with the same types. It is broadcast as a Bloom filter of bounded
    size, so more keys only add false positives. Rows with equal keys, including nulls, end up in the same output.
    """
    hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in keys_df.columns)})"
    word_index = F.expr(f"pmod(shiftright({hash_sql}, 18), {_SIEVE_WORDS})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_df = F.broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(F.bit_or(bitmask).alias("_bits"))
    )
    might_match = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.col("_bits")) == bitmask
    )
    return df.join(bloom_df, might_match, "left_semi"), df.join(
        bloom_df, might_match, "left_anti"
    )


def anti_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Run a null-safe anti-join for wide, mostly unmatched rows. Rows the Bloom filter rules out skip the shuffle."""
    candidates_df, unmatched_df = split_by_candidate_keys(
        df,
        join_null_safe(
            df.select(*keys_df.columns), keys_df, keys_df.columns, "left_semi"
        ),
    )
    return unmatched_df.unionByName(
        join_null_safe(candidates_df, keys_df, keys_df.columns, "left_anti")
    )


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return df.withColumn("_salt", F.pmod(F.hash(salt_by), _NUM_SALTS))


def _aggregate_per_salt(
    salted_df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    having: Column | None = None,
) -> DataFrame:
    """Aggregate each group and replicate the result only for the salts it uses, so small groups add no overhead."""
    used_salts = F.expr("bit_or(shiftleft(1L, _salt))").alias("_salts")
    groups_df = salted_df.groupBy(*keys).agg(
        used_salts, *(expr.alias(name) for name, expr in aggregates.items())
    )
    if having is not None:
        groups_df = groups_df.where(having)
    replicated_df = groups_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
    )
    return replicated_df.where("bit_get(_salts, _salt) = 1").drop("_salts")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    aggregates: Mapping[str, Column],
    having: Column | None = None,
) -> DataFrame:
    """Add group-level aggregates to every row, without shuffling a whole group to one task as a window would.

    Rows are salted by the `salt_by` column. Groups that have a null key or fail `having` are dropped.
    """
    salted_df = _with_salt(df, salt_by)
    return salted_df.join(
        _aggregate_per_salt(salted_df, keys, aggregates, having), [*keys, "_salt"]
    ).drop("_salt")


def join_salted(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a skewed left side, salting it by `salt_by` to spread hot keys across tasks. Right joins are unsupported."""
    salted_df = _with_salt(left, salt_by)
    replicated_df = right.join(_aggregate_per_salt(salted_df, keys, {}), list(keys))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def join_lookup(
    left: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join skewed rows to a growing lookup table, using a broadcast join if it fits and a salted join otherwise."""
    materialized_df = materialize(lookup)
    if fits_broadcast(materialized_df):
        return left.join(F.broadcast(materialized_df), list(keys), how)
    return join_salted(left, materialized_df.hint("merge"), keys, salt_by, how)


def push_down_key_filter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prefilter `df` before a join with the single-column `keys_df`. A small key set is pushed down to the scan, which
    skips data by statistics and Bloom filters. A large one would hit most row groups, so `df` is left unfiltered.
    """
    key_values = [
        key for (key,) in keys_df.distinct().limit(MAX_PUSHDOWN_KEYS + 1).collect()
    ]
    return (
        df.where(F.col(keys_df.columns[0]).isin(key_values))
        if len(key_values) <= MAX_PUSHDOWN_KEYS
        else df
    )
