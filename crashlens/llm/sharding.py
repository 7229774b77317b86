"""Shuffle a corpus of any size into training shards using a two-pass external shuffle.

The first pass partitions rows by a seeded hash into buckets that fit in memory. The second applies a Fisher-Yates
permutation to each bucket and writes it. Concatenated, the buckets form a uniformly random ordering of all rows, and
the shards are contiguous ranges of that ordering whose row counts differ by at most one.

Each bucket gets its global offset from a metadata row that is shuffled along with its data rows, so the bucket counts
never need to be joined or collected to the driver.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.batches import distribute_library
from crashlens.llm.columns import text_or_empty
from crashlens.plans.running import SLICE_COLUMN, with_running_sums
from crashlens.plans.scratch import lasting_result, materialize, scratch_scope

BUCKET_BYTES = 32 * 2**20
RECORD_OVERHEAD = 16

_BUCKETS_PER_SLICE = 10_000


def record_size() -> Column:
    """Return a document's size in a shard, in bytes: its UTF-8 text plus a fixed overhead."""
    return F.octet_length(text_or_empty()).cast("bigint") + RECORD_OVERHEAD


@lru_cache(maxsize=1)
def fisher_yates(count: int, seed: int, bucket: int) -> np.ndarray:
    """Return a deterministic permutation of `count` indices, so that a retried task writes the same rows."""
    swaps = (
        np.random.PCG64([seed, bucket]).random_raw(count)
        % np.arange(1, count + 1, dtype=np.uint64)
    ).tolist()
    indices = list(range(count))
    for i in range(count - 1, 0, -1):
        indices[i], indices[swaps[i]] = indices[swaps[i]], indices[i]
    return np.array(indices, np.int64)


def _bucket_id(num_buckets: int) -> Column:
    return F.pmod("draw", F.lit(num_buckets)).cast("int").alias("bucket")


def _plan_buckets(
    docs: DataFrame, shuffle_key: Column, bucket_bytes: int
) -> tuple[int, int, DataFrame]:
    """Return the row count, the bucket count, and a DataFrame with the `span` of global positions for each `bucket`."""
    with lasting_result(docs.sparkSession) as persist_result:
        keys_df = materialize(
            docs.select(shuffle_key.alias("draw"), record_size().alias("size"))
        )
        num_rows, total_bytes = keys_df.agg(F.count("*"), F.sum("size")).first()
        num_buckets = (total_bytes or 0) // bucket_bytes + 1
        counts_df = (
            keys_df.groupBy(_bucket_id(num_buckets))
            .count()
            .withColumn(SLICE_COLUMN, F.expr(f"bucket div {_BUCKETS_PER_SLICE}"))
        )
        cumulative_df = with_running_sums(
            counts_df, [], ["bucket"], reached=F.col("count")
        )
        return (
            num_rows,
            num_buckets,
            persist_result(
                cumulative_df.selectExpr(
                    "bucket", "struct(reached - count AS start, count) AS span"
                )
            ),
        )


def _shuffled_position(seed: int) -> Column:
    """Map each row's `rank` to its shuffled position within its `bucket`."""

    @F.arrow_udf("bigint")
    def permute_ranks(buckets: pa.Array, counts: pa.Array, ranks: pa.Array) -> pa.Array:
        buckets = buckets.to_numpy()
        ranks = ranks.to_numpy()
        positions = np.empty(len(ranks), np.int64)
        for bucket_id, first_row in zip(
            *np.unique(buckets, return_index=True), strict=True
        ):
            in_bucket = buckets == bucket_id
            positions[in_bucket] = fisher_yates(
                counts[first_row].as_py(), seed, int(bucket_id)
            )[ranks[in_bucket]]
        return pa.array(positions)

    return permute_ranks("bucket", "span.count", "rank")


@scratch_scope()
def write_shuffled_shards(
    docs: DataFrame,
    folder: str,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write all rows to a new `folder` as Parquet, partitioned by shard, and return the written table.

    The output has the input columns plus `shard` and `slot`, which replace any existing columns with those names. Slots
    are consecutive from 0 and follow the file order within a shard. Duplicate texts and rows with null or duplicate ids
    are shuffled like any others; fully identical rows share a bucket and each get their own slot. The order depends on
    the ids, the texts, `seed` and `bucket_bytes`, but not on input partitioning. `docs` is read twice and must return
    the same rows both times.
    """
    if shards < 1 or seed < 0:
        raise ValueError(
            "there must be at least one shard, and the seed must not be negative"
        )
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    distribute_library(spark)
    shuffle_key = F.xxhash64(F.lit(seed), "doc_id", text_or_empty())
    num_rows, num_buckets, spans_df = _plan_buckets(docs, shuffle_key, bucket_bytes)

    bucketed_df = (
        docs.select(F.struct("*").alias("row"), shuffle_key.alias("draw"))
        .withColumn("bucket", _bucket_id(num_buckets))
        .unionByName(spans_df, allowMissingColumns=True)
        .repartitionById(num_buckets, "bucket")
    )
    # The metadata row holding the span has a null `draw`, so it sorts first.
    bucket_window = (
        Window.partitionBy("bucket")
        .orderBy(F.asc_nulls_first("draw"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sharded_df = (
        bucketed_df.withColumns(
            {
                "rank": F.row_number().over(bucket_window) - 2,
                "span": F.first("span").over(bucket_window),
            }
        )
        .where("rank >= 0")
        .withColumn("position", F.col("span.start") + _shuffled_position(seed))
        .withColumn("shard", F.expr(f"int(position * {shards} div {max(num_rows, 1)})"))
        .selectExpr(
            "row.*",
            f"position - (shard * {num_rows}L + {shards - 1}) div {shards} AS slot",
            "shard",
        )
    )
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
    return spark.read.schema(sharded_df.schema).parquet(folder)
