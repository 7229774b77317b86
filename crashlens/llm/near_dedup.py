"""Near-duplicate clustering: MinHash LSH generates candidates, odd sketches filter them, and shingle sets verify them.

Only the connected components are needed, which avoids an all-pairs comparison within each bucket:

1. Deduplicate documents with identical shingle sets.
2. Compare each bucket member with the bucket's leader, its most central document. This connects a cluster of any size
   in a linear number of comparisons.
3. In buckets that still span several components, count the shingles each member shares with any other component.
   Prune members with too few to form an edge, such as texts that only have a passage in common.
4. Split the remaining members into blocks of bounded size. Each task compares the odd sketches of a pair of blocks.
5. Join the full shingle sets only to documents with a sketch match. Each task verifies its pairs locally and emits
   only the edges that merge two components.

No step discards a candidate that could merge two components. The full sets store each shingle as its 64-bit hash.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.batches import map_batches, map_texts, lengths_to_offsets
from crashlens.llm.columns import unique_column_name, text_or_empty
from crashlens.llm.minhash import SKETCH_FIELDS, MinHash
from crashlens.plans.graphs import connected_components
from crashlens.plans.joins import (
    broadcast_if_measured_small,
    join_salted,
    with_group_aggregates,
)
from crashlens.plans.ranking import deduplicate_by_key
from crashlens.plans.scratch import keeping_only_result, materialize

BLOCK_SHINGLES = 250_000
DEFAULT_MINHASH = MinHash()

# Fixed overhead per document, in shingles, when sizing blocks. This also bounds the number of documents per block.
_DOCUMENT_OVERHEAD = 400
_MEMBER_COLUMNS = (
    "odd_sketch",
    "doc_id",
    "component_id",
    "n_shingles",
    "shared",
    "is_low",
    "is_high",
)


@keeping_only_result
def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return the documents that share a bucket, with their shared `buckets` and the sum of those sizes as `reach`."""
    sketches = materialize(sketches)
    entries = sketches.select("doc_id", F.explode("band_keys").alias("bucket"))
    collisions = with_group_aggregates(
        entries, ["bucket"], "doc_id", {"size": F.count("*")}, F.col("size") > 1
    )
    candidates = collisions.groupBy("doc_id").agg(
        F.sum("size").alias("reach"), F.collect_set("bucket").alias("buckets")
    )
    return candidates.join(
        sketches.select("doc_id", "n_shingles", "odd_sketch"), "doc_id"
    )


def _assign_bucket_leaders(candidates: DataFrame) -> DataFrame:
    """Return each bucket's non-leader members, with `leader` set to the member with the highest `reach`."""
    members = candidates.select(
        "doc_id", "n_shingles", "reach", F.explode("buckets").alias("bucket")
    )
    leader = F.max_by("doc_id", F.struct("reach", "doc_id"))
    return with_group_aggregates(
        members, ["bucket"], "doc_id", {"leader": leader}
    ).where("doc_id != leader")


def _join_pair_column(pairs: DataFrame, lookup: DataFrame, column: str) -> DataFrame:
    """Join `column` onto both sides of (`doc_id`, `other`) pairs. The join on `other` is salted to handle skew."""
    other_lookup = lookup.select(
        F.col("doc_id").alias("other"), F.col(column).alias(f"other_{column}")
    )
    return join_salted(pairs, other_lookup, ["other"], "doc_id").join(
        lookup.select("doc_id", column), "doc_id"
    )


def _leader_pairs(
    followers: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    pairs = _join_pair_column(
        followers.selectExpr("doc_id", "leader AS other").distinct(),
        candidates,
        "odd_sketch",
    )
    differing_bits = F.zip_with(
        "odd_sketch",
        "other_odd_sketch",
        lambda left, right: F.bit_count(left.bitwiseXOR(right)),
    )
    hamming_distance = F.aggregate(differing_bits, F.lit(0), lambda acc, x: acc + x)
    return pairs.where(hamming_distance <= minhash.max_sketch_distance).select(
        "doc_id", "other"
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the pairs whose full shingle sets meet the Jaccard threshold."""
    shingle_cols = ("shingles", "other_shingles")
    sizes = (
        F.size(col).cast("bigint")
        for col in (F.array_intersect(*shingle_cols), *shingle_cols)
    )
    return (
        _join_pair_column(materialize(pairs), sets, "shingles")
        .where(minhash.is_enough(*sizes))
        .select("doc_id", "other")
    )


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.toDF("doc_id", "component_id"), "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _filter_multi_component_keys(df: DataFrame, key: str, **aggregates) -> DataFrame:
    """Keep the rows whose key occurs in more than one component, adding the given per-key aggregates."""
    is_mixed = F.min("component_id") != F.max("component_id")
    return with_group_aggregates(
        df, [key], "doc_id", {"is_mixed": is_mixed, **aggregates}, F.col("is_mixed")
    )


def _filter_linkable_members(
    followers: DataFrame, sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep the members of multi-component buckets that have enough `shared` shingles to match another component."""
    aggregates = {
        "fewest_shingles": F.min("n_shingles"),
        "main_component": F.max_by("component_id", F.struct("reach", "doc_id")),
    }
    unresolved = materialize(
        _filter_multi_component_keys(followers, "bucket", **aggregates)
    )
    id_cols = ["doc_id", "component_id"]
    member_sets = unresolved.select(*id_cols).distinct().join(sets, "doc_id")
    shingles = member_sets.select(*id_cols, F.explode("shingles").alias("shingle"))
    shared_counts = (
        _filter_multi_component_keys(shingles, "shingle")
        .groupBy("doc_id")
        .agg(F.count("*").alias("shared"))
    )
    # Upper bound on similarity: assume the other document has all the shared shingles and is as small as possible.
    can_match = minhash.is_enough(
        F.col("shared"), F.col("n_shingles"), F.greatest("fewest_shingles", "shared")
    )
    return unresolved.join(shared_counts, "doc_id").where(can_match)


def _assign_tiles(
    members: DataFrame, candidates: DataFrame, block_shingles: int
) -> DataFrame:
    """Assign members to each `tile`, a pair of blocks. Main-component blocks come last and are never paired together.

    Buckets with the same leader mostly overlap, so they are pooled to shuffle each document per pool, not per bucket.
    """
    pool_keys = ["leader", "main_component"]
    pooled = members.select(
        *pool_keys, "doc_id", "component_id", "n_shingles", "shared"
    ).distinct()
    is_outside_main = F.col("component_id") != F.col("main_component")
    weight = F.col("n_shingles") + _DOCUMENT_OVERHEAD
    block_counts = {
        name: F.ceil(F.sum(F.when(condition, weight).otherwise(0)) / block_shingles)
        for name, condition in (("outer", is_outside_main), ("inner", ~is_outside_main))
    }
    doc_hash = F.xxhash64("doc_id")
    block = F.when(is_outside_main, F.pmod(doc_hash, "outer")).otherwise(
        F.col("outer") + F.pmod(doc_hash, "inner")
    )
    return (
        with_group_aggregates(
            materialize(pooled), pool_keys, "doc_id", block_counts, F.col("outer") > 0
        )
        .join(candidates.select("doc_id", "odd_sketch"), "doc_id")
        .withColumn("block", block)
        .withColumn(
            "partner",
            F.expr("explode(sequence(0, if(block < outer, outer + inner, outer) - 1))"),
        )
        .withColumns(
            {
                "is_low": F.expr("block <= partner"),
                "is_high": F.expr("block >= partner"),
            }
        )
        .select(
            F.array(
                *pool_keys, F.least("block", "partner"), F.greatest("block", "partner")
            ).alias("tile"),
            *_MEMBER_COLUMNS,
        )
    )


def _group_by_tile(placed: DataFrame) -> DataFrame:
    return placed.groupBy("tile").agg(
        F.collect_list(F.struct(*placed.drop("tile").columns)).alias("members")
    )


class _Tile:
    """The members of a pair of blocks, or of a single block compared with itself."""

    def __init__(self, members: pa.StructArray, minhash: MinHash) -> None:
        self._members, self._minhash = members, minhash
        self._sketches = (
            members.field("odd_sketch")
            .flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(len(members), -1)
        )
        (
            self._ids,
            self._components,
            self._sizes,
            self._shared,
            self._is_low,
            self._is_high,
        ) = (np.array(members.field(name)) for name in _MEMBER_COLUMNS[1:])

    def _close_pairs(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each low-block member with the high-block members of other components that pass the sketch test."""
        minhash = self._minhash
        sizes = self._sizes
        shared = self._shared
        for i in np.flatnonzero(self._is_low):
            is_eligible = self._is_high & (self._components != self._components[i])
            candidates = np.flatnonzero(
                is_eligible
                & minhash.is_enough(np.minimum(shared, shared[i]), sizes, sizes[i])
            )
            distances = np.bitwise_count(
                self._sketches[candidates] ^ self._sketches[i]
            ).sum(axis=1)
            if len(candidates := candidates[distances <= minhash.max_sketch_distance]):
                yield i, candidates

    def narrowed(self, tile_key: list[int]) -> Iterator[Sequence]:
        """Yield the members that have a sketch match, if any, as columns in the `_assign_tiles` output schema.

        If matches are sparse, each pair becomes its own tile, with the same key in every pool that contains the pair.
        """
        if not (
            pair_chunks := [
                np.column_stack(np.broadcast_arrays(*pair))
                for pair in self._close_pairs()
            ]
        ):
            return
        pairs = np.concatenate(pair_chunks)
        if len(pairs) > 2 * len(matched := np.unique(pairs)):
            yield [tile_key] * len(matched), *self._members.take(matched).flatten()
        else:
            *member_cols, _, _ = self._members.take(pairs.ravel()).flatten()
            in_both_blocks = np.ones(pairs.size, bool)
            yield np.sort(self._ids[pairs]).repeat(
                2, axis=0
            ).tolist(), *member_cols, in_both_blocks, in_both_blocks

    def links(self) -> Iterator[tuple[int, int]]:
        """Yield the pairs that meet the Jaccard threshold on their full sets and merge two separate components."""
        encoded = self._members.field("shingles").flatten().dictionary_encode()
        sizes, components = self._sizes, self._components
        codes = encoded.indices.to_numpy()
        offsets = lengths_to_offsets(sizes)
        for i, candidates in self._close_pairs():
            shingle_mask = np.zeros(len(encoded.dictionary), np.int32)
            shingle_mask[codes[offsets[i] : offsets[i + 1]]] = 1
            overlaps = np.add.reduceat(
                shingle_mask[codes], offsets[:-1], dtype=np.int64
            )[candidates]
            for j in candidates[
                self._minhash.is_enough(overlaps, sizes[candidates], sizes[i])
            ]:
                if components[j] != components[i]:
                    components[components == components[j]] = components[i]
                    yield self._ids[i], self._ids[j]


def _with_sets_if_close(
    placed: DataFrame, sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep the members that have a sketch match within their tile, and join their `shingles`."""

    def filter_by_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            for tile_key, members in zip(*batch.columns, strict=True):
                yield from _Tile(members.values, minhash).narrowed(tile_key.as_py())

    matched_members = materialize(
        map_batches(
            _group_by_tile(placed), filter_by_sketch, placed.schema.toNullable()
        ).distinct()
    )
    return matched_members.join(
        sets.withColumn("n_shingles", F.size("shingles")), ["doc_id", "n_shingles"]
    )


def _tile_links(placed: DataFrame, minhash: MinHash) -> DataFrame:
    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            for members in batch["members"]:
                if edges := list(_Tile(members.values, minhash).links()):
                    yield zip(*edges, strict=True)

    return map_batches(
        _group_by_tile(placed), find_edges, "doc_id bigint, other bigint"
    )


@keeping_only_result
def mark_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = DEFAULT_MINHASH,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in the cluster) and `kept` for each input row.

    Texts without words never match. Rows with a null id never match either, and are kept with a null `component_id`.
    Rows that share an id are treated as one document, which can match through any of their texts.
    """
    docs = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().cast("binary").alias("text")
    )
    sketches = materialize(map_texts(docs, minhash.sketch, SKETCH_FIELDS))
    valid_sketches = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    digest_aggregates = {"other": F.min("doc_id"), "copies": F.count("*")}
    exact_duplicates = with_group_aggregates(
        valid_sketches, ["set_digest"], "doc_id", digest_aggregates, F.col("copies") > 1
    )

    candidates = _find_shared_buckets(
        deduplicate_by_key(valid_sketches, ["set_digest"], ["doc_id"])
    )
    candidate_docs = docs.join(
        broadcast_if_measured_small(candidates.select("doc_id")), "doc_id", "left_semi"
    ).distinct()
    sets = materialize(
        map_texts(candidate_docs, minhash.hashed_set_lists, "shingles array<bigint>")
    )
    followers = materialize(_assign_bucket_leaders(candidates))
    components = connected_components(
        _verify_pairs(_leader_pairs(followers, candidates, minhash), sets, minhash)
    )

    remaining = _filter_linkable_members(
        _with_component_id(followers, components), sets, minhash
    )
    edges = _tile_links(
        _with_sets_if_close(
            _assign_tiles(remaining, candidates, block_shingles), sets, minhash
        ),
        minhash,
    )
    components = connected_components(
        components.union(edges).union(exact_duplicates.select("doc_id", "other"))
    )
    clustered = _with_component_id(sketches.select("doc_id", "n_shingles"), components)
    return clustered.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = DEFAULT_MINHASH
) -> DataFrame:
    """Drop near duplicates found by `mark_near_duplicates`, keeping each cluster's smallest id and all input columns."""
    dropped_id_col = unique_column_name(docs, "dropped_id")
    dropped_ids = (
        mark_near_duplicates(docs, minhash)
        .where("NOT kept")
        .select(F.col("doc_id").alias(dropped_id_col))
    )
    return docs.join(
        broadcast_if_measured_small(dropped_ids),
        F.col("doc_id") == F.col(dropped_id_col),
        "left_anti",
    )
