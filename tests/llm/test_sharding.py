import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet

from crashlens.llm import queries
from crashlens.llm.sharding import fisher_yates, write_shuffled_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    read_stored_rows,
    with_clashing_columns,
)
from tests.rows import values


def assert_shards_balanced_and_contiguous(assignments, num_shards):
    counts = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]
    assert max(counts.values()) - min(counts[shard] for shard in range(num_shards)) <= 1


def test_query_assigns_each_document_exactly_once(spark, medium_dir):
    sharded_df = queries.shuffled_shards(spark, medium_dir)
    source_rows = sorted(read_stored_rows(medium_dir, "documents", "doc_id", "text"))
    assert values(sharded_df, "doc_id", "size", "text_crc32", "law", "grown_shard") == [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in source_rows
    ]
    assert_shards_balanced_and_contiguous(values(sharded_df, "shard", "slot"), 40)


def test_all_permutations_are_equally_likely():
    counts = Counter(tuple(fisher_yates(4, seed, 0)) for seed in range(4800))
    assert len(counts) == 24
    assert 150 < min(counts.values()) <= max(counts.values()) < 250


def test_order_is_random_matches_file_order_and_depends_only_on_seed(spark, tmp_path):
    def write_and_get_order(dir_name, num_partitions, seed):
        docs_df = spark.range(0, 3001, 1, num_partitions).selectExpr(
            "id AS doc_id", "if(id < 1000, 'hot', string(id)) AS text"
        )
        sharded_df = write_shuffled_shards(
            docs_df, str(tmp_path / dir_name), shards=3, seed=seed, bucket_bytes=8000
        )
        assert_shards_balanced_and_contiguous(values(sharded_df, "shard", "slot"), 3)
        return [doc_id for *_, doc_id in values(sharded_df, "shard", "slot", "doc_id")]

    order = write_and_get_order("first", 1, seed=1)
    assert sorted(order) == list(range(3001))
    assert (
        order
        == write_and_get_order("again", 5, seed=1)
        != write_and_get_order("other", 1, seed=2)
    )
    assert abs(np.corrcoef(order, range(3001))[0, 1]) < 0.06
    assert abs(np.corrcoef(order[1:], order[:-1])[0, 1]) < 0.06
    ids_by_file = [
        pyarrow.parquet.read_table(file)["doc_id"].to_pylist()
        for file in sorted(tmp_path.glob("first/*/*.parquet"))
    ]
    assert sum(ids_by_file, []) == order
    assert max(map(len, ids_by_file)) < 500


def test_assigns_slots_to_edge_case_rows_with_more_shards_than_rows(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "twice"),
        (20, "twice"),
        (None, "long " * 500_000),
    ]
    docs_df = with_clashing_columns(documents(spark, rows)).selectExpr(
        "*", "'old' AS shard", "map(1, 2) AS extra"
    )
    sharded_df = write_shuffled_shards(
        docs_df, str(tmp_path / "shards"), shards=20, bucket_bytes=2**20
    )
    assert values(sharded_df, "doc_id", "text") == rows
    assert_shards_balanced_and_contiguous(values(sharded_df, "shard", "slot"), 20)
    assert_clashing_columns_preserved(sharded_df)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        values(
            write_shuffled_shards(documents(spark, []), str(tmp_path / "shards"), 4),
            "shard",
            "slot",
        )
        == []
    )


def test_order_matches_reference_hash_bucketing_and_shuffle(spark, tmp_path):
    docs_df = documents(spark, [(n, f"{n:4d}") for n in range(100)])
    seed = 7
    num_buckets = 5
    hashed_rows = values(
        docs_df.selectExpr(f"xxhash64({seed}, doc_id, text)", "doc_id")
    )
    expected = []
    for bucket in range(num_buckets):
        bucket_doc_ids = [
            doc_id
            for row_hash, doc_id in hashed_rows
            if row_hash % num_buckets == bucket
        ]
        positions = fisher_yates(len(bucket_doc_ids), seed, bucket)
        expected += [
            doc_id for _, doc_id in sorted(zip(positions, bucket_doc_ids, strict=True))
        ]
    sharded_df = write_shuffled_shards(
        docs_df, str(tmp_path / "shards"), 4, seed, bucket_bytes=450
    )
    assert values(sharded_df, "shard", "slot", "doc_id") == [
        (*divmod(n, 25), doc_id) for n, doc_id in enumerate(expected)
    ]
