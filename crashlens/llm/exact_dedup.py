"""Skew-aware exact deduplication that keeps heavy hitters out of the shuffle.

A Misra-Gries summary finds candidate digests that may each cover more than `heavy_share` of the rows, and an exact
recount verifies them and picks the id to keep. There are at most 1 / `heavy_share` heavy hitters at any data size, so
they are broadcast and their duplicates are resolved map-side. The remaining digests contain no hot keys and are
shuffled. The default share shrinks as the number of shuffle partitions grows; see `default_heavy_hitter_share`.

Texts are compared by SHA-256 digest, with null treated as empty. The largest doc_id in each group is kept; a null id
is kept only if the group has no other. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.columns import unique_column_name, text_or_empty
from crashlens.plans.ranking import deduplicate_by_key
from crashlens.plans.scratch import keeping_only_result, materialize

HEAVY_HITTER_SHARE = 0.001
MIN_HEAVY_HITTER_SHARE = 0.0001  # Spark's freqItems keeps at most 10,000 counters


def default_heavy_hitter_share(spark: SparkSession) -> float:
    """Return one shuffle partition's share of the rows, clamped to [`MIN_HEAVY_HITTER_SHARE`, `HEAVY_HITTER_SHARE`].

    With up to 10,000 partitions, no shuffled digest then has more rows than an average partition.
    """
    return min(
        HEAVY_HITTER_SHARE,
        max(
            1 / int(spark.conf.get("spark.sql.shuffle.partitions")),
            MIN_HEAVY_HITTER_SHARE,
        ),
    )


def _text_digest() -> Column:
    return F.sha2(text_or_empty(), 256)


def _materialize_digests(docs: DataFrame) -> DataFrame:
    return materialize(docs.select("doc_id", _text_digest().alias("text_sha256")))


def _group_by_digest(digests: DataFrame) -> DataFrame:
    return digests.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )


def find_heavy_hitters(
    digests: DataFrame, heavy_share: float | None = None
) -> DataFrame:
    """Return `text_sha256`, `keep_id` and `group_size` for duplicate groups exceeding `heavy_share` of the rows."""
    heavy_share = heavy_share or default_heavy_hitter_share(digests.sparkSession)
    # freqItems keeps 1 / heavy_share Misra-Gries counters per task and merges them. It has no false negatives.
    summary = digests.stat.freqItems(["text_sha256"], heavy_share)
    candidates = summary.select(F.explode(summary.columns[0]).alias("text_sha256"))
    exact_counts = _group_by_digest(
        digests.join(F.broadcast(candidates), "text_sha256", "left_semi")
    )
    return exact_counts.where(
        F.col("group_size") > max(1.0, heavy_share * digests.count())
    )


def mark_exact_duplicates(
    docs: DataFrame, heavy_share: float | None = None
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every input row.

    Identical rows each count toward `group_size` and are all marked the same way.
    """
    digests = _materialize_digests(docs)
    heavy_hitters = F.broadcast(materialize(find_heavy_hitters(digests, heavy_share)))
    tail_digests = digests.join(heavy_hitters, "text_sha256", "left_anti")
    marked = digests.join(heavy_hitters, "text_sha256").unionByName(
        tail_digests.join(_group_by_digest(tail_digests), "text_sha256")
    )
    return marked.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


@keeping_only_result
def _heavy_hitter_keep_ids(docs: DataFrame, heavy_share: float | None) -> DataFrame:
    return find_heavy_hitters(_materialize_digests(docs), heavy_share).select(
        "text_sha256", "keep_id"
    )


def drop_exact_duplicates(
    docs: DataFrame, heavy_share: float | None = None
) -> DataFrame:
    """Keep exactly one row per distinct text, preserving all columns, even if the retained row is itself duplicated."""
    digest_col = unique_column_name(docs, "digest")
    keep_id_col = unique_column_name(docs, "keep_id")
    heavy_hitters = F.broadcast(
        _heavy_hitter_keep_ids(docs, heavy_share).toDF(digest_col, keep_id_col)
    )
    is_duplicate = (_text_digest() == F.col(digest_col)) & ~F.col("doc_id").eqNullSafe(
        F.col(keep_id_col)
    )
    remaining = docs.join(heavy_hitters, is_duplicate, "left_anti").select(
        F.struct("*").alias("row"), _text_digest().alias("digest")
    )
    return deduplicate_by_key(
        remaining, ["digest"], [F.desc_nulls_last("row.doc_id")]
    ).select("row.*")
