"""Detect benchmark contamination in training documents using only built-in Spark functions.

1. Compute SimHash fingerprints over sliding windows of each document, sized to match the benchmark items. Windows
   start every few words and are shorter than their items by that stride, so one always falls entirely within a copy.
2. Index the items' windows, at every offset, in a multi-index hash table. Probing it finds every window within the
   Hamming `radius`, which catches all verbatim copies and most edited ones. The index is broadcast one bounded-size
   shard at a time, so document windows are never shuffled. With multiple shards, they are materialized once. Each
   key's fingerprints are packed into one array, so a large benchmark needs few shards and probes read sequentially.
3. Align each candidate hit's item with a passage of the same length (shorter at document boundaries), and verify the
   pair by its exact weighted shingle similarity.

Similarity is the weighted Jaccard index of the two multisets of word shingles. Shingles are weighted by inverse item
frequency, so shared question templates contribute little. Words are runs of letters and digits; case and punctuation
are ignored. An item shorter than the shingle size forms a single shingle and therefore only matches verbatim. Items
without words and null texts never match.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.columns import (
    row_key,
    unique_column_name,
    text_or_empty,
    join_by_row_key,
)
from crashlens.llm.simhash import (
    MAX_WINDOW,
    EXACT_BLOCK_VARIANTS,
    generate_block_variants,
    compute_window_fingerprints,
    with_lsh_keys,
    hash_word_features,
)
from crashlens.plans.joins import join_lookup
from crashlens.plans.projection import union_all
from crashlens.plans.ranking import deduplicate_by_key
from crashlens.plans.scratch import keeping_only_result, materialize
from crashlens.sources.inputs import create_empty_df

_MAX_STRIDE = 8
# The memory overhead of one broadcast table row, expressed as an equivalent number of fingerprints.
_FINGERPRINTS_PER_ROW = 12
_HIT_SCHEMA = (
    "row struct<of_id: bigint, of_text: bigint>, item bigint, start int, n_words int"
)
_CJK_RANGES = r"\x{3040}-\x{30ff}\x{3400}-\x{9fff}"  # kana and ideographs, each of which counts as a word
_WORD_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_CJK_RANGES}]]+|[{_CJK_RANGES}]"


@dataclass(frozen=True)
class SearchConfig:
    """Match thresholds and index settings for the contamination search."""

    min_similarity: float = 0.75
    shingle_words: int = 5
    radius: int = (
        8  # 188 variants per window; 7 gives 68, and 3 only 4, which suits very large benchmarks
    )
    min_item_words: int = (
        1  # increase if the benchmark has items short enough to appear in any text by chance
    )
    index_rows_per_pass: int = 750_000


DEFAULT_SEARCH_CONFIG = SearchConfig()


def _words() -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_WORD_PATTERN), 0)


def _explode_shingles(words_col: str, shingle_size: int) -> Column:
    starts_expr = f"sequence(1, greatest(size({words_col}) - {shingle_size - 1}, 1))"
    return F.expr(
        f"explode(transform({starts_expr}, i -> array_join(slice({words_col}, i, {shingle_size}), ' '))) AS shingle"
    )


def _deduplicate_items(tokenized_items: DataFrame) -> DataFrame:
    """Return one row per `item` with its `words` and the `stride` and size (`own_size`) of its search windows."""
    # The last word's feature depends on the text that follows the item, so windows exclude that word.
    return (
        tokenized_items.select("item", "words")
        .distinct()
        .selectExpr(
            "*",
            f"least(shiftleft(1, int(log2(greatest(size(words) div 4, 1)))), {_MAX_STRIDE}) AS stride",
        )
        .selectExpr(
            "*",
            f"int(least(greatest(size(words) div stride - 1, 1) * stride, {MAX_WINDOW})) AS own_size",
        )
    )


def _build_item_windows(
    items: DataFrame, window_sizes: set[int], in_context: bool
) -> DataFrame:
    features = hash_word_features("words", in_context).alias("features")
    item_features = items.select(
        "item", "own_size", F.size("words").alias("n_words"), features
    )
    windows = compute_window_fingerprints(
        item_features, [(0, size) for size in sorted(window_sizes)], step=1
    )
    return windows.where(
        f"size = own_size AND position + size + {int(in_context)} <= n_words"
    ).drop("own_size")


def _build_index_shards(
    item_windows: DataFrame, search: SearchConfig
) -> list[DataFrame]:
    """Build the multi-index table as bounded-size shards mapping each `key` to its distinct fingerprints (`filed`)."""
    num_partitions = int(
        item_windows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    fingerprints = (
        item_windows.select("size", "fingerprint")
        .repartition(num_partitions, "fingerprint")
        .distinct()
    )
    # Salt the keys so that even one shared by all windows produces arrays far smaller than a shard.
    salt = F.pmod(
        F.xxhash64("fingerprint"),
        F.lit(item_windows.count() // search.index_rows_per_pass + 1),
    )
    grouped = with_lsh_keys(
        fingerprints, generate_block_variants(search.radius)
    ).groupBy("key", salt.alias("piece"))
    index = materialize(grouped.agg(F.collect_list("fingerprint").alias("filed")))
    estimated_size = (
        index.agg(F.sum(1 + F.size("filed") / _FINGERPRINTS_PER_ROW)).first()[0] or 0
    )
    num_shards = int(estimated_size // search.index_rows_per_pass) + 1
    shard_id = F.pmod(F.xxhash64("key", "piece"), F.lit(num_shards))
    return [index.where(shard_id == i).drop("piece") for i in range(num_shards)]


def _find_candidate_hits(
    docs: DataFrame, items: DataFrame, search: SearchConfig, in_context: bool
) -> DataFrame:
    """Return the candidate alignment (`row`, `item`, `start`) for each matching window."""
    # Safe to collect: there are fewer than 30 distinct (stride, size) combinations.
    if not (window_shapes := items.select("stride", "own_size").distinct().collect()):
        return create_empty_df(docs.sparkSession, _HIT_SCHEMA)
    item_windows = materialize(
        _build_item_windows(items, {size for _, size in window_shapes}, in_context)
    )
    shards = _build_index_shards(item_windows, search)

    doc_features = docs.select(row_key().alias("row"), _words().alias("words"))
    doc_features = doc_features.select(
        "row.*", hash_word_features("words", in_context).alias("features")
    )
    offsets_and_sizes = sorted(
        {
            (offset, size)
            for stride, size in window_shapes
            for offset in range(0, _MAX_STRIDE, stride)
        }
    )
    doc_windows = compute_window_fingerprints(
        doc_features, offsets_and_sizes, _MAX_STRIDE
    )
    probes = with_lsh_keys(
        materialize(doc_windows) if len(shards) > 1 else doc_windows,
        EXACT_BLOCK_VARIANTS,
    )

    def probe_shard(shard: DataFrame) -> DataFrame:
        return materialize(
            probes.join(F.broadcast(shard), "key")
            .withColumn("item_fingerprint", F.explode("filed"))
            .where(f"bit_count(fingerprint ^ item_fingerprint) <= {search.radius}")
            .selectExpr(
                "struct(of_id, of_text) AS row", "position", "size", "item_fingerprint"
            )
            .hint("rebalance")
        )

    item_lookup = item_windows.withColumnsRenamed(
        {"fingerprint": "item_fingerprint", "position": "item_position"}
    )
    hits = join_lookup(
        union_all(*map(probe_shard, shards)),
        item_lookup,
        ["size", "item_fingerprint"],
        "row",
    )
    return hits.selectExpr(
        "row", "item", "position - item_position AS start", "n_words"
    )


def _collect_alignments(
    docs: DataFrame, items: DataFrame, search: SearchConfig
) -> DataFrame:
    """Group candidate hits by `row` into `alignments`: the matched items and their starting word offsets."""
    hits = union_all(
        _find_candidate_hits(
            docs, items.where("size(words) > 1"), search, in_context=True
        ),
        _find_candidate_hits(
            docs, items.where("size(words) = 1"), search, in_context=False
        ),
    )
    return hits.groupBy("row").agg(
        F.collect_set(F.struct("item", "start", "n_words")).alias("alignments")
    )


def _extract_passages(docs: DataFrame, alignments: DataFrame) -> DataFrame:
    """Extract the document passage to compare with the item for each alignment."""
    matched_docs = join_by_row_key(docs, alignments, "alignments").where(
        "alignments IS NOT NULL"
    )
    tokenized_docs = matched_docs.select(
        row_key().alias("row"), "doc_id", "alignments", _words().alias("words")
    )
    passage_expr = (
        "slice(words, greatest(start, 0) + 1, n_words + least(start, 0)) AS passage"
    )
    aligned = tokenized_docs.select("row", "doc_id", "words", F.inline("alignments"))
    return aligned.selectExpr(
        "row", "doc_id", "item", "greatest(start, 0) AS start_word", passage_expr
    ).distinct()


def _score_passages(
    passages: DataFrame, items: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute each passage's similarity to its item. Identical passages across documents are scored only once."""

    # IDF weights are scaled by 1000 and rounded up to integers so that their sums are exact.
    def idf_weight(item_frequency: Column, num_items: int = items.count()) -> Column:
        return F.ceil(1000 * F.log1p(num_items / item_frequency))

    item_shingles = materialize(
        items.select("item", _explode_shingles("words", shingle_words))
        .groupBy("item", "shingle")
        .count()
    )
    shingle_weights = item_shingles.groupBy("shingle").agg(
        idf_weight(F.count("*")).alias("weight")
    )
    weighted_shingles = join_lookup(item_shingles, shingle_weights, ["shingle"], "item")
    item_weights = weighted_shingles.groupBy("item").agg(
        F.expr("sum(weight * count) AS item_weight")
    )

    passages = passages.withColumn("wording", F.xxhash64("passage"))
    pair_keys = ["item", "wording"]
    passage_shingles = (
        passages.select(*pair_keys, "passage")
        .distinct()
        .select(*pair_keys, _explode_shingles("passage", shingle_words))
    )
    passage_shingles = materialize(
        passage_shingles.groupBy(*pair_keys, "shingle").agg(F.count("*").alias("times"))
    )
    passage_shingles = join_lookup(
        passage_shingles, shingle_weights, ["shingle"], "wording", "left"
    )
    passage_shingles = join_lookup(
        passage_shingles, item_shingles, ["item", "shingle"], "wording", "left"
    )
    weight_sums = materialize(
        passage_shingles.withColumn(
            "weight", F.coalesce("weight", idf_weight(F.lit(1)))
        )
        .groupBy(*pair_keys)
        .agg(
            F.expr("sum(weight * times) AS own"),
            F.expr("sum(weight * least(times, coalesce(count, 0))) AS common"),
        )
    )
    similarity_expr = "common / (own + item_weight - common) AS similarity"
    scores = join_lookup(weight_sums, item_weights, ["item"], "wording").selectExpr(
        *pair_keys, similarity_expr
    )
    passage_spans = passages.withColumn("n_words", F.size("passage")).drop("passage")
    return join_lookup(passage_spans, scores, pair_keys, "row").drop("wording")


@keeping_only_result
def _find_best_matches(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig
) -> DataFrame:
    docs = docs.select("doc_id", "text")
    tokenized_items = benchmark.select("item_id", _words().alias("words")).withColumn(
        "item", F.xxhash64("words")
    )
    tokenized_items = materialize(
        tokenized_items.where(F.size("words") >= max(search.min_item_words, 1))
    )
    items = materialize(_deduplicate_items(tokenized_items))
    passages = materialize(
        _extract_passages(docs, _collect_alignments(docs, items, search))
    )
    verified = _score_passages(passages, items, search.shingle_words).where(
        F.col("similarity") >= search.min_similarity
    )
    best_matches = materialize(
        deduplicate_by_key(
            verified, ["row", "item"], [F.desc("similarity"), "start_word", "n_words"]
        )
    )
    return join_lookup(
        best_matches,
        tokenized_items.select("item", "item_id").distinct(),
        ["item"],
        "row",
    )


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = DEFAULT_SEARCH_CONFIG
) -> DataFrame:
    """Find the best match for each benchmark item (`item_id`, `text`) in each document, omitting clean documents.

    Returns `doc_id`, `item_id`, `start_word` (zero-based; the earliest on ties), `n_words` and `similarity`. Duplicate
    rows in either input count once. Null ids are reported like any other id.
    """
    return _find_best_matches(docs, benchmark, search).select(
        "doc_id", "item_id", "start_word", "n_words", "similarity"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = DEFAULT_SEARCH_CONFIG
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    match_count_col = unique_column_name(docs, "items_held")
    marked_docs = join_by_row_key(
        docs,
        _find_best_matches(docs, benchmark, search).groupBy("row").count(),
        match_count_col,
    )
    return marked_docs.where(F.col(match_count_col).isNull()).drop(match_count_col)
