"""Exact BM25 top-k search that uses bit-sliced signatures to prune documents before scoring.

1. Weighted sums over the bit slices give an upper bound on the score of every query-document pair.
2. The documents with the highest bounds are scored exactly. The k-th best of those scores is the query's threshold.
3. Every document whose bound reaches the threshold is scored exactly. The rest provably cannot be in the top k.

Queries are broadcast in batches of bounded size, which are processed sequentially. The shuffled data consists of the
query term counts and the candidates.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.batches import map_batches, summarize_texts, iter_text_slices
from crashlens.llm.bit_slices import Block, build_signature_blocks
from crashlens.llm.bm25 import Bm25, QueryBatch
from crashlens.llm.columns import row_key, text_bytes, join_by_row_key
from crashlens.llm.terms import Terms
from crashlens.plans.joins import broadcast_if_measured_small, join_lookup
from crashlens.plans.projection import union_all
from crashlens.plans.ranking import top_n_per_group
from crashlens.plans.running import split_into_range_slices, with_running_sums
from crashlens.plans.scratch import keeping_only_result, materialize

TERMS_PER_BATCH = 100_000

# Fixed overhead per query, in terms, when sizing batches. This also caps the number of queries per batch.
_QUERY_WEIGHT = 32
# Some of the highest bounds are false positives, so more than k candidates are scored to set the threshold.
_CANDIDATES_PER_RESULT = 4


@dataclass(frozen=True)
class TextIndex:
    """Documents, their signature blocks, and partial document frequencies that must be summed per term."""

    docs: DataFrame
    signatures: DataFrame
    vocabulary: DataFrame

    @classmethod
    def of(cls, docs: DataFrame) -> "TextIndex":
        """Build an index for a single search. To reuse it across searches, `save` and `load` it."""

        def build_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
            for row_keys, texts in iter_text_slices(batches):
                for doc_indices, block in build_signature_blocks(Terms.of(texts)):
                    block_keys = pa.ListArray.from_arrays(
                        [0, len(doc_indices)], row_keys.take(doc_indices)
                    )
                    yield block_keys, [block.lengths], [block.slices.tobytes()]

        def count_doc_frequencies(slices: Iterator[pa.Array]) -> Iterator[Sequence]:
            for terms in map(Terms.of, slices):
                yield terms.distinct, np.bincount(terms.frequencies()[1])

        schema = "rows array<struct<of_id: bigint, of_text: bigint>>, lengths array<bigint>, slices binary"
        signatures = materialize(
            map_batches(
                docs.select(row_key().alias("row"), text_bytes()),
                build_signatures,
                schema,
            )
        )
        return cls(
            docs,
            signatures,
            summarize_texts(docs, count_doc_frequencies, "term binary, holders bigint"),
        )

    @classmethod
    def load(cls, docs: DataFrame, path: str) -> "TextIndex":
        """Load a saved index. `docs` must be the documents it was built from."""
        return cls(
            docs,
            *(
                docs.sparkSession.read.parquet(f"{path}/{table}")
                for table in ("signatures", "vocabulary")
            ),
        )

    def save(self, path: str) -> None:
        self.signatures.write.parquet(f"{path}/signatures")
        _sum_document_frequencies(self.vocabulary).write.parquet(f"{path}/vocabulary")

    def size(self) -> tuple[int, int]:
        """Return the number of documents with at least one term, and their total term count."""
        num_docs, num_terms = (
            self.signatures.select(F.explode("lengths"))
            .agg(F.count("col"), F.sum("col"))
            .first()
        )
        return num_docs, num_terms or 0


def _sum_document_frequencies(vocabulary: DataFrame) -> DataFrame:
    return vocabulary.groupBy("term").agg(F.sum("holders").alias("holders"))


@keeping_only_result
def _build_query_batches(
    queries: DataFrame, vocabulary: DataFrame, bm25: Bm25, terms_per_batch: int
) -> DataFrame:
    """Return the weighted terms (`entries`) and `batch` number of each `item_id` that can match a document."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for ids, texts in iter_text_slices(batches):
            terms = Terms.of(texts)
            text_indices, codes, counts = terms.frequencies()
            yield ids.take(text_indices), terms.distinct.take(codes), counts

    texts = queries.select(F.col("item_id").cast("bigint"), text_bytes()).distinct()
    query_terms = materialize(
        map_batches(texts, count_terms, "item_id bigint, term binary, repeats bigint")
    )
    doc_freqs = _sum_document_frequencies(
        vocabulary.join(
            broadcast_if_measured_small(query_terms.select("term").distinct()),
            "term",
            "left_semi",
        )
    )
    weighted_queries = (
        join_lookup(query_terms, doc_freqs, ["term"], "item_id")
        .withColumn("weight", F.col("repeats") * bm25.weight(F.col("holders")))
        .where("weight > 0")
        .groupBy("item_id")
        .agg(
            F.collect_list(F.struct("term", "weight")).alias("entries"),
            (F.sum(F.ceil(F.length("term") / 32)) + _QUERY_WEIGHT).alias("load"),
        )
    )
    running_loads = with_running_sums(
        split_into_range_slices(weighted_queries, [], ["item_id"]),
        [],
        ["item_id"],
        load_so_far=F.col("load"),
    )
    return running_loads.selectExpr(
        "item_id", "entries", f"(load_so_far - load) div {terms_per_batch} AS batch"
    )


def _select_candidates(
    index: TextIndex,
    batch: Broadcast[QueryBatch],
    selector: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Return the `query`, `row` and `bound` of the pairs that `selector` selects from each block's upper bounds."""

    def select_by_bound(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for blocks in batches:
            for row_keys, lengths, slices in zip(*blocks.columns, strict=True):
                bounds = batch.value.upper_bounds(
                    Block.from_bytes(lengths.values.to_numpy(), slices.as_py())
                )
                query_indices, doc_indices = np.nonzero(selector(bounds))
                yield query_indices, row_keys.values.take(doc_indices), bounds[
                    query_indices, doc_indices
                ]

    return map_batches(
        index.signatures,
        select_by_bound,
        "query int, row struct<of_id: bigint, of_text: bigint>, bound bigint",
    )


class _TopBoundsSelector:
    """Selects the positive bounds that enter a query's running top n within a task."""

    def __init__(self, n: int) -> None:
        self._places, self._highest = n, None

    def __call__(self, bounds: np.ndarray) -> np.ndarray:
        previous_top = (
            np.zeros((len(bounds), self._places), np.int64)
            if self._highest is None
            else self._highest
        )
        self._highest = np.sort(np.hstack([previous_top, bounds]))[:, -self._places :]
        return (bounds > previous_top[:, :1]) & (bounds >= self._highest[:, :1])


def _best_of(
    contenders: DataFrame, index: TextIndex, batch: Broadcast[QueryBatch], k: int
) -> DataFrame:
    """Score the candidates exactly and return each query's top k. Each text is tokenized once for all queries."""

    def score_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for ids, query_lists, texts in iter_text_slices(batches):
            doc_indices = query_lists.value_parent_indices().to_numpy()
            query_indices = query_lists.flatten().to_numpy()
            for chunk, scores in batch.value.scores(
                Terms.of(texts), doc_indices, query_indices
            ):
                yield query_indices[chunk], ids.take(doc_indices[chunk]), scores

    queries_by_row = contenders.groupBy("row").agg(F.collect_set("query"))
    joined = join_by_row_key(
        index.docs.select("doc_id", "text"), queries_by_row, "asked"
    )
    texts = joined.where("asked IS NOT NULL").select(
        F.col("doc_id").cast("bigint"), "asked", text_bytes()
    )
    scored = map_batches(
        texts, score_candidates, "query int, doc_id bigint, score bigint"
    ).where("score > 0")
    return top_n_per_group(
        scored, ["query"], [F.desc("score"), F.asc_nulls_last("doc_id")], k
    )


@keeping_only_result
def _search_batch(
    queries: DataFrame, index: TextIndex, bm25: Bm25, k: int
) -> DataFrame:
    spark = queries.sparkSession
    query_table = queries.toArrow()
    batch = spark.sparkContext.broadcast(
        QueryBatch(query_table["entries"].combine_chunks(), bm25)
    )

    num_candidates = _CANDIDATES_PER_RESULT * k
    initial_candidates = top_n_per_group(
        _select_candidates(index, batch, _TopBoundsSelector(num_candidates)),
        ["query"],
        [F.desc("bound"), "row"],
        num_candidates,
    )
    kth_results = (
        _best_of(initial_candidates, index, batch, k)
        .where(F.col("list_position") == k)
        .toArrow()
    )
    thresholds = np.ones((len(query_table), 1), np.int64)
    thresholds[kth_results["query"].to_numpy(), 0] = kth_results["score"].to_numpy()

    top_k = _best_of(
        _select_candidates(index, batch, lambda bounds: bounds >= thresholds),
        index,
        batch,
        k,
    )
    query_ids = spark.createDataFrame(
        pa.table(
            {"query": np.arange(len(query_table)), "item_id": query_table["item_id"]}
        )
    )
    return top_k.join(F.broadcast(query_ids), "query").selectExpr(
        "item_id", "list_position AS rank", "doc_id", "score"
    )


@keeping_only_result
def search(
    queries: DataFrame,
    index: TextIndex,
    k: int = 20,
    terms_per_batch: int = TERMS_PER_BATCH,
    **scoring: int,
) -> DataFrame:
    """Return the top k documents with a positive score for each query (`item_id`, `text`), as `item_id`, `rank`
    (1-based), `doc_id` and `score`. `scoring` may set the `k1_tenths` and `b_percent` parameters of `Bm25`.

    Ties are broken by ascending id, nulls last. Query terms are weighted by their frequency in the query. Null and
    empty texts have no terms and never match, as queries or as documents. Duplicate documents are counted and returned
    separately. Duplicate queries are deduplicated, and different texts with the same id, including null, are merged
    into one query.
    """
    bm25 = Bm25(*index.size(), **scoring)
    batched = _build_query_batches(queries, index.vocabulary, bm25, terms_per_batch)
    batch_ids = sorted(
        batch_id for (batch_id,) in batched.select("batch").distinct().collect()
    ) or [0]
    return union_all(
        *(
            _search_batch(batched.where(F.col("batch") == batch_id), index, bm25, k)
            for batch_id in batch_ids
        )
    )
