"""Entry points that run each operator, with its production settings, on the tables in a data directory.

The tables are `documents` (doc_id, text), `labels` (doc_id, quality, toxic), `benchmark` (item_id, text), `pages`
(page_id, url, html) and `embeddings` (vec_id, embedding), each stored as `NAME.parquet`. Vocabulary files are looked up
in `tokenizer_dir`, which defaults to the environment variable TOKENIZER_DIR.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import (
    bpe,
    decontamination,
    exact_dedup,
    lexical_search,
    main_text,
    near_dedup,
    pii,
    quality,
    resampling,
    sharding,
    token_files,
    toxicity,
    vector_search,
)
from crashlens.llm.columns import text_or_empty
from crashlens.llm.training import fold_id
from crashlens.plans.scratch import create_temp_folder
from crashlens.sources.inputs import table_path

QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _vocabulary_path(name: str, tokenizer_dir: str | None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _with_prediction(
    scored_df: DataFrame, is_holdout: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        predicted,
        *scored_df.columns[2:],
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, and whether deduplication keeps the document."""
    return near_dedup.mark_near_duplicates(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality. A fifth of the labels is held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = fold_id(5) == 0
    network = quality.train_quality_network(
        docs, read_table(spark, data_dir, "labels").where(~is_holdout)
    )
    return _with_prediction(
        quality.score_quality(docs, network), is_holdout, QUALITY_THRESHOLD
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the canonical document and the size of its exact-duplicate group."""
    return exact_dedup.mark_exact_duplicates(read_table(spark, data_dir, "documents"))


def seekable_token_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    end_id: int = 2,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to token files, then read back each document's offset, token count and checksum."""
    output_path = out_dir or create_temp_folder(spark)
    encoder = token_files.TextEncoder(
        _vocabulary_path("word_bpe_49k.json", tokenizer_dir)
    )
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), output_path, encoder, end_id
    )
    return token_files.read_token_files(spark, output_path).selectExpr(
        "doc_id",
        "start",
        "bigint(size(token_ids)) AS n_tokens",
        "crc32(packed_ids) AS ids_crc32",
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's byte-level BPE token ids, with digests of the ids and the decoded text."""
    codec = bpe.Codec.load(_vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir))
    return bpe.encode_and_decode(docs, codec).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the ids and the decoded text."""
    return tokenize_documents(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("token_ids")


def _is_toxicity_holdout() -> Column:
    return fold_id(3) == 1


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents. A third of the labels is held out for evaluation."""
    labels = read_table(spark, data_dir, "labels").where(~_is_toxicity_holdout())
    return toxicity.train_toxicity_model(
        read_table(spark, data_dir, "documents"), labels
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, and the spans of its toxic sentences."""
    scored_df = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), fit_toxicity_model(spark, data_dir)
    )
    return _with_prediction(scored_df, _is_toxicity_holdout(), toxicity.THRESHOLD)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    articles_df = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return articles_df.withColumn("n_chars", F.length("text").cast("bigint"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every occurrence of a benchmark item in a document, with its position and similarity."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_benchmark_passages(docs, benchmark)


def shuffled_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_shards: int = 40,
    seed: int = 0,
) -> DataFrame:
    """Shuffle the documents into shards with equal row counts, then read back each document's shard and position."""
    output_path = out_dir or f"{create_temp_folder(spark)}/shards"
    return sharding.write_shuffled_shards(
        read_table(spark, data_dir, "documents"), output_path, n_shards, seed
    ).select(
        "doc_id",
        sharding.record_size().alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def surrogate_texts(
    spark: SparkSession, data_dir: str, key: str | None = None
) -> DataFrame:
    """Replace each document's PII with surrogates. `key` is a secret and defaults to the SURROGATE_KEY env variable."""
    if not (key := key or os.environ.get("SURROGATE_KEY")):
        raise ValueError(
            "pass a secret key, or name one in the environment variable SURROGATE_KEY"
        )
    pseudonymized_df = pii.replace_personal_data(
        read_table(spark, data_dir, "documents"), key.encode()
    )
    return pseudonymized_df.selectExpr(
        "doc_id", "text", "bigint(size(entities)) AS n_entities", "entities"
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_step: int = 50
) -> DataFrame:
    """Return the top `k` inner products for each vector whose id is a multiple of `query_step`.

    Vector components are first quantized to integer units of 1/256.
    """

    def quantize(component: Column) -> Column:
        return F.when(
            F.abs(component) < float("inf"), F.floor(256 * component.cast("double"))
        )

    vectors_df = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", F.transform("embedding", quantize)
    )
    return vector_search.top_inner_products(
        vectors_df.where(F.col("vec_id") % query_step == 0), vectors_df, k
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against the benchmark, and its rank if it is in the 5% sample."""
    return resampling.rank_by_importance(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )


def ranked_documents(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top `k` documents by BM25 score for each benchmark item."""
    index = lexical_search.TextIndex.of(read_table(spark, data_dir, "documents"))
    return lexical_search.search(read_table(spark, data_dir, "benchmark"), index, k)
