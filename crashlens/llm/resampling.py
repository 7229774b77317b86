"""Sample documents that resemble a target corpus, following Xie et al., "Data Selection for Language Models via
Importance Resampling" (2023).

Both corpora are represented by exact counts of hashed word n-grams. Each bucket gets the log ratio of its target
frequency to its source frequency, with add-one smoothing, and a document's importance weight is the sum of its
features' log ratios. Adding Gumbel noise to the weights and taking the top k samples without replacement. Log ratios
and noise are fixed-point integers (thousandths), so sums are order-independent, and the noise is derived from a hash,
so task retries are deterministic.

The texts are scanned three times, for the head vocabulary, the counts and the weights, and are never shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.batches import map_texts, lengths_to_offsets, summarize_texts
from crashlens.llm.columns import row_key, unique_column_name, join_by_row_key
from crashlens.llm.head_vocabulary import HeadVocabulary, build_head_vocabulary
from crashlens.llm.terms import Terms
from crashlens.plans.projection import union_all
from crashlens.plans.running import with_row_numbers
from crashlens.plans.scratch import keeping_only_result, materialize


@dataclass(frozen=True)
class ResamplingConfig:
    """Feature extraction and sampling settings."""

    percent: int = 5
    min_words: int = 20
    longest_run: int = 3
    buckets: int = 10_000
    seed: int = 42
    head_size: int = (
        2**15
    )  # number of unigrams, and of bigrams; one of each adds at most 68 bytes to the broadcast


DEFAULT_RESAMPLING_CONFIG = ResamplingConfig()


def count_features_by_bucket(
    docs: DataFrame, vocabulary: Broadcast[HeadVocabulary], max_ngram_size: int
) -> np.ndarray:
    """Count the features in each hash bucket. Each task pre-aggregates its input to at most one row per bucket."""

    def count_partition(batches: Iterator[pa.Array]) -> Iterator[Sequence]:
        counts = np.zeros(vocabulary.value.buckets, np.int64)
        for batch in batches:
            for _, buckets in vocabulary.value.features(
                Terms.of(batch), max_ngram_size
            ):
                counts += np.bincount(buckets, minlength=len(counts))
        yield np.flatnonzero(counts), counts[counts > 0]

    bucket_sums = (
        summarize_texts(docs, count_partition, "bucket bigint, features bigint")
        .groupBy("bucket")
        .sum("features")
        .toArrow()
    )
    totals = np.zeros(vocabulary.value.buckets, np.int64)
    totals[bucket_sums[0].to_numpy()] = bucket_sums[1].to_numpy()
    return totals


def _compute_log_ratios(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    ratios = (
        (target + 1.0)
        * (source.sum() + len(source))
        / ((source + 1.0) * (target.sum() + len(target)))
    )
    return np.floor(1000 * np.log(ratios)).astype(np.int64)


def _compute_importance_weights(
    docs: DataFrame, target: DataFrame, settings: ResamplingConfig
) -> DataFrame:
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        build_head_vocabulary(docs, settings.head_size, settings.buckets)
    )
    log_ratios = _compute_log_ratios(
        *(
            count_features_by_bucket(df, vocabulary, settings.longest_run)
            for df in (docs, target)
        )
    )

    def compute_weights(texts: pa.Array) -> Sequence[np.ndarray]:
        terms = Terms.of(texts)
        counts, weights = np.zeros((2, len(texts)), np.int64)
        for starts, buckets in vocabulary.value.features(terms, settings.longest_run):
            bounds = np.searchsorted(starts, terms.bounds)
            counts += np.diff(bounds)
            weights += np.diff(lengths_to_offsets(log_ratios[buckets])[bounds])
        return terms.lengths, counts, weights

    keyed_df = docs.select(
        F.col("doc_id").cast("bigint"), row_key().alias("row"), "text"
    )
    return map_texts(
        keyed_df,
        compute_weights,
        "n_words bigint, n_features bigint, weight bigint",
        carry=("doc_id", "row"),
    )


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(digest.substr(1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return F.floor(-1000 * F.ln(-F.ln(uniform)))


@keeping_only_result
def _score_and_rank(
    docs: DataFrame, target: DataFrame, settings: ResamplingConfig
) -> DataFrame:
    scored_df = _compute_importance_weights(docs, target, settings).withColumn(
        "score", F.col("weight") + _gumbel_noise(settings.seed)
    )
    scored_df = materialize(scored_df)
    is_eligible = F.isnotnull("doc_id") & (F.col("n_words") >= settings.min_words)
    sample_size = scored_df.where(is_eligible).count() * settings.percent // 100
    ranked_df = with_row_numbers(
        scored_df.where(is_eligible),
        [],
        [F.desc("score"), "doc_id", "row"],
        "rank",
        "bigint",
    )
    eligible_df = ranked_df.withColumn(
        "rank", F.when(F.col("rank") <= sample_size, F.col("rank"))
    )
    return union_all(eligible_df, scored_df.where(~is_eligible))


def rank_by_importance(
    docs: DataFrame,
    target: DataFrame,
    settings: ResamplingConfig = DEFAULT_RESAMPLING_CONFIG,
) -> DataFrame:
    """Return `doc_id`, `n_features`, `weight`, `score`, `rank` (1-based; null if not sampled) and `n_words` per row.

    Samples the configured percentage, rounded down, of the documents with enough words; ties go to the smaller id.
    A null or empty text has no features and a weight of 0. A row with a null id contributes to the feature counts, but
    has no score and is never sampled. Duplicate rows in either table are counted each time. An empty target is treated
    as the uniform distribution.
    """
    return _score_and_rank(docs, target, settings).select(
        "doc_id", "n_features", "weight", "score", "rank", "n_words"
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    settings: ResamplingConfig = DEFAULT_RESAMPLING_CONFIG,
) -> DataFrame:
    """Return the rows sampled by `rank_by_importance`, with all their columns.

    Rows with the same id and text are kept or dropped together.
    """
    rank_col = unique_column_name(docs, "rank")
    sampled_df = (
        _score_and_rank(docs, target, settings)
        .where("rank IS NOT NULL")
        .groupBy("row")
        .agg(F.min("rank"))
    )
    return (
        join_by_row_key(docs, sampled_df, rank_col)
        .where(F.isnotnull(rank_col))
        .drop(rank_col)
    )
