"""Exact top-k maximum inner product search for any number of queries and vectors.

1. Aggregate the Gram matrix of all vectors on the executors. Its singular vectors define the rotation.
2. Score every query against the few largest-norm vectors. Its k-th best score is its lower bound (`floor`).
3. Partition the vectors into bands by descending norm, and each band into shards. A query is sent only to bands whose
   norms are large enough to reach its lower bound, and a shard only to query blocks that contain such a query.
4. Each task holds one query block and scans one shard in descending norm order, pruning as in `inner_products`.

Pruning is most effective when norms vary and a few directions dominate. For isotropic vectors of equal norm, the cost
stays close to O(queries * vectors), as it does for every exact method.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from crashlens.llm.batches import map_batches, lengths_to_offsets
from crashlens.llm.inner_products import (
    SCORE_TOLERANCE,
    Rotation,
    TopKInnerProducts,
    to_padded_matrix,
)
from crashlens.plans.projection import union_all, with_once
from crashlens.plans.ranking import top_n_per_group
from crashlens.plans.scratch import keeping_only_result, materialize


@dataclass(frozen=True)
class TilingConfig:
    """Partitioning settings, which do not affect results. Sizes are in vector components of eight bytes each."""

    longest_size: int = (
        2**17
    )  # Total size of the largest-norm vectors, which are broadcast
    block_size: int = 2**22  # Total size of the queries a task holds in memory
    shard_size: int = 2**24  # Total size of the vectors streamed through a task
    bands: int = 16
    leading_energy: float = 0.9


DEFAULT_TILING_CONFIG = TilingConfig()


def _prepare_valid_vectors(df: DataFrame, component_type: str) -> DataFrame:
    vector = F.col("embedding").cast(f"array<{component_type}>")
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_df = df.where(F.isnotnull("vec_id") & is_finite).select(
        F.col("vec_id").cast("bigint"), vector.alias("vector")
    )
    return materialize(with_once(valid_df, length=F.sqrt(squared_norm)))


def _vector_sort_order() -> list[Column]:
    """Return sort keys for descending norm, with identical vectors adjacent and ordered by id."""
    return [F.desc("length"), F.xxhash64("vector"), F.col("vec_id")]


def _to_ids_and_matrix(
    batch: pa.RecordBatch, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    return batch["vec_id"].to_numpy(), to_padded_matrix(batch["vector"], dimensions)


def _compute_gram_matrix(vectors: DataFrame, dimensions: int) -> np.ndarray:
    def compute_partial_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        partial_gram = np.zeros((dimensions, dimensions))
        for batch in batches:
            matrix = to_padded_matrix(batch["vector"], dimensions).astype(np.float64)
            partial_gram += matrix.T @ matrix
        flat_indices = np.flatnonzero(np.tril(partial_gram))
        yield flat_indices, partial_gram.flat[flat_indices]

    sums = (
        map_batches(
            vectors.select("vector"), compute_partial_gram, "cell bigint, part double"
        )
        .groupBy("cell")
        .sum("part")
    )
    flat_indices, totals = (column.to_numpy() for column in sums.toArrow().columns)
    gram = np.zeros((dimensions, dimensions))
    gram.flat[flat_indices] = totals
    return gram + np.tril(gram, -1).T


def _with_score_lower_bounds(
    queries: DataFrame, top_norm_vectors: DataFrame, rotation: Rotation, k: int
) -> DataFrame:
    """Add `floor`: each query's k-th best score against `top_norm_vectors`, or negative infinity if it has none."""
    dimensions = len(rotation.axes)
    vector_batches = [
        _to_ids_and_matrix(batch, dimensions)
        for batch in top_norm_vectors.toArrow().to_batches()
    ]
    broadcast_batches = queries.sparkSession.sparkContext.broadcast(vector_batches)

    def compute_lower_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            top_k = TopKInnerProducts(
                *_to_ids_and_matrix(batch, dimensions),
                np.full(len(batch), -np.inf),
                rotation,
                k,
            )
            for vector_batch in broadcast_batches.value:
                top_k.offer(*vector_batch)
            yield *batch.columns, top_k.floors

    return map_batches(
        queries, compute_lower_bounds, queries.withColumn("floor", F.lit(0.0)).schema
    )


def _count_matching(
    thresholds: Sequence[float], predicate: Callable[[Column], Column]
) -> Column:
    return F.size(F.filter(F.lit(list(thresholds)).cast("array<double>"), predicate))


def _lookup_by_index(values: np.ndarray, index: Column) -> Column:
    return F.lit(values.tolist()).cast("array<bigint>")[index]


def _spread(offsets: np.ndarray, group: Column) -> Column:
    """Hash `vec_id` to an index in the group's offset range, so that duplicate vectors do not cause skew."""
    return _lookup_by_index(offsets, group) + F.pmod(
        F.xxhash64("vec_id"), _lookup_by_index(np.diff(offsets), group)
    )


def _build_tiles(
    queries: DataFrame,
    vectors: DataFrame,
    band_boundaries: Sequence[float],
    dimensions: int,
    tiling: TilingConfig,
) -> DataFrame:
    """Partition rows by `tile` and sort each tile's queries before its vectors. Vector rows have a null `floor`."""
    vectors = vectors.withColumn(
        "band",
        _count_matching(band_boundaries, lambda boundary: boundary > F.col("length")),
    )
    shard_counts = np.zeros(len(band_boundaries) + 1, np.int64)
    max_norms = np.zeros(len(band_boundaries) + 1)
    for band, count, max_norm in (
        vectors.groupBy("band").agg(F.count("*"), F.max("length")).collect()
    ):
        shard_counts[band] = ceil(count * dimensions / tiling.shard_size)
        max_norms[: band + 1] = np.maximum(max_norms[: band + 1], max_norm)
    shard_offsets = lengths_to_offsets(shard_counts)

    # Order queries by the number of bands they need, so that only the last blocks scan the small-norm vectors.
    required_bands = _count_matching(
        max_norms.tolist(),
        lambda norm: norm * F.col("length") * (1 + SCORE_TOLERANCE) >= F.col("floor"),
    )
    queries = materialize(queries.withColumn("bands", required_bands))
    query_counts = np.zeros(len(shard_counts) + 1, np.int64)
    for num_bands, count in queries.groupBy("bands").count().collect():
        query_counts[num_bands] = count
    query_offsets = lengths_to_offsets(query_counts)
    queries_per_block = max(tiling.block_size // dimensions, 1)
    num_blocks = ceil(query_offsets[-1] / queries_per_block)

    def tile_id(block: Column, shard: Column) -> Column:
        return (block * int(shard_offsets[-1]) + shard).alias("tile")

    replicated_queries = queries.withColumn(
        "shard",
        F.explode(
            F.sequence(F.lit(0), _lookup_by_index(shard_offsets, F.col("bands")) - 1)
        ),
    )
    query_block = F.floor(_spread(query_offsets, F.col("bands")) / queries_per_block)
    first_query_index = _lookup_by_index(query_offsets, F.col("band") + 1)
    replicated_vectors = vectors.where(
        first_query_index < int(query_offsets[-1])
    ).withColumn(
        "block",
        F.explode(
            F.sequence(
                F.floor(first_query_index / queries_per_block), F.lit(num_blocks - 1)
            )
        ),
    )
    tile_rows = union_all(
        replicated_queries.select(
            tile_id(query_block, F.col("shard")), "vec_id", "vector", "length", "floor"
        ),
        replicated_vectors.select(
            tile_id(F.col("block"), _spread(shard_offsets, F.col("band"))),
            "vec_id",
            "vector",
            "length",
        ),
    )
    max_partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(num_blocks * int(shard_offsets[-1]), max_partitions) or 1
    partitioned = tile_rows.repartitionById(
        num_partitions, F.pmod("tile", F.lit(num_partitions)).cast("int")
    )
    return partitioned.sortWithinPartitions(
        "tile", F.isnull("floor"), *_vector_sort_order()
    )


def _iter_tile_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
    """Yield `((tile, is_query), batch_slice)` for each run of consecutive rows with the same tile and row type."""
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        is_query = batch["floor"].is_valid().to_numpy(zero_copy_only=False)
        boundaries = 1 + np.flatnonzero((np.diff(tiles) != 0) | np.diff(is_query))
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield (tiles[start], is_query[start]), batch.slice(start, end - start)


def _search_tiles(
    tiles: DataFrame, rotation: Rotation, k: int, score_type: str
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for _, tile_batches in groupby(
            _iter_tile_batches(batches), lambda keyed_batch: keyed_batch[0][0]
        ):
            query_batches, top_k = [], None
            for (_, is_query), batch in tile_batches:
                if is_query:
                    query_batches.append(batch)
                elif query_batches:
                    if top_k is None:
                        query_block = pa.concat_batches(query_batches)
                        lower_bounds = query_block["floor"].to_numpy()
                        top_k = TopKInnerProducts(
                            *_to_ids_and_matrix(query_block, len(rotation.axes)),
                            lower_bounds,
                            rotation,
                            k,
                        )
                    top_k.offer(*_to_ids_and_matrix(batch, len(rotation.axes)))
            if top_k:
                yield top_k.found()

    return map_batches(
        tiles, search_partition, f"query_id bigint, vec_id bigint, score {score_type}"
    )


@keeping_only_result
def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    tiling: TilingConfig = DEFAULT_TILING_CONFIG,
) -> DataFrame:
    """Return each query's top k inner products as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding` columns; a query never matches its own id. Scores are exact 64-bit integers
    if both embeddings have integral types, and doubles otherwise. Raises ValueError if a norm could overflow a score.

    Ties are broken by the smaller id. Rows with a null id, a null vector, or a null or non-finite component are ignored.
    Short and empty vectors are zero-padded. Rows that share an id are deduplicated, keeping the highest score.
    """
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    )
    is_integral = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    score_type, norm_limit = ("bigint", 3e9) if is_integral else ("double", 1e140)
    queries, vectors = _prepare_valid_vectors(
        queries, score_type
    ), _prepare_valid_vectors(vectors, score_type)
    quantiles = [band / tiling.bands for band in range(tiling.bands)]
    dimensions, max_norm, band_boundaries = (
        union_all(queries, vectors.withColumn("banded", F.col("length")))
        .agg(
            F.max(F.size("vector")),
            F.max("length"),
            F.percentile_approx("banded", quantiles, 1000),
        )
        .first()
    )
    if (max_norm or 0) > norm_limit:
        raise ValueError(
            f"the products of a vector of length {max_norm:.3g} may not fit into a {score_type}"
        )
    dimensions = dimensions or 1

    rotation = Rotation.of(
        _compute_gram_matrix(vectors, dimensions), tiling.leading_energy
    )
    top_norm_vectors = vectors.orderBy(*_vector_sort_order()).limit(
        tiling.longest_size // dimensions
    )
    tiles = _build_tiles(
        _with_score_lower_bounds(queries, top_norm_vectors, rotation, k),
        vectors,
        (band_boundaries or [])[1:],
        dimensions,
        tiling,
    )
    grouped_candidates = _search_tiles(tiles, rotation, k, score_type).groupBy(
        "query_id", "vec_id"
    )
    top_k = top_n_per_group(
        grouped_candidates.agg(F.max("score").alias("score")),
        ["query_id"],
        [F.desc("score"), "vec_id"],
        k,
    )
    return top_k.selectExpr("query_id", "list_position AS rank", "vec_id", "score")
