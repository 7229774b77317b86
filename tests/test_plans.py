"""Compare the skew-safe operations with pure Python results, using settings that split small inputs across tasks."""

import os
from collections import Counter
from itertools import accumulate, pairwise
from random import Random
from types import SimpleNamespace

import numpy
import pytest
from pyspark.sql import functions as F

from crashlens.plans import actions, graphs, joins, quantiles, ranking, running, scratch
from crashlens.session import overridden
from tests.rows import table, values

RNG = Random(7)
SKEWED_ROWS = [
    (RNG.choice(["hot"] * 6 + ["a", "b", None]), row_id, RNG.randrange(50))
    for row_id in range(3000)
]


@pytest.fixture(autouse=True)
def many_small_tasks(spark):
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
    }
    with overridden(spark, settings):
        yield


@pytest.fixture(scope="module")
def skewed(spark):
    return scratch.materialize(
        table(spark, "key string, id int, size int", SKEWED_ROWS)
    )


def members(key):
    return [row for row in SKEWED_ROWS if row[0] == key]


def get_max_partition_rows(df):
    return max(Counter(values(df.select(F.spark_partition_id()))).values())


def test_running_sums_are_correct_when_hot_key_spans_range_slices(skewed):
    sliced_df = running.split_into_range_slices(skewed, ["key"], [F.desc("id")])
    assert len(set(values(sliced_df.where("key = 'hot'"), running.SLICE_COLUMN))) > 3
    expected = {}
    for key in ("hot", "a", "b", None):
        rows = members(key)[::-1]
        expected |= zip(
            (row[1] for row in rows), accumulate(row[2] for row in rows), strict=True
        )
    running_sums_df = running.with_running_sums(
        sliced_df, ["key"], [F.desc("id")], total=F.col("size")
    )
    assert dict(values(running_sums_df, "id", "total")) == expected


def test_new_ids_are_consecutive_after_max_existing_id(spark, skewed):
    numbered_df = running.with_next_ids(
        skewed, table(spark, "number bigint", [(5,), (40,)]), "number", ["id"]
    )
    assert values(numbered_df, "id", "number") == [
        (i, i + 41) for i in range(len(SKEWED_ROWS))
    ]


@pytest.mark.parametrize(("limit", "offset"), [(3, 0), (5, 2), (20, 1500)])
def test_top_n_per_group_applies_limit_and_offset(skewed, limit, offset):
    page_df = ranking.top_n_per_group(
        skewed, ["key"], [F.desc("size"), "id"], limit, offset
    ).where("key = 'hot'")
    sorted_ids = [
        row[1] for row in sorted(members("hot"), key=lambda row: (-row[2], row[1]))
    ]
    assert (
        values(page_df, "list_position", "id")
        == list(enumerate(sorted_ids, 1))[offset : offset + limit]
    )


def test_top_n_computes_totals_before_limit_and_keeps_null_items(spark):
    df = table(
        spark, "item string, n int", [("a", 1), ("a", 2), (None, 3), ("b", 2), ("c", 1)]
    )
    top_df = ranking.top_n_with_totals(df, [], "item", ["n"], {"total": "n"}, 2)
    assert values(top_df, "list_position", "item", "n", "total") == [
        (1, "a", 3, 9),
        (2, None, 3, 9),
    ]


def test_group_aggregates_are_joined_to_rows_without_partition_skew(skewed):
    result_df = joins.with_group_aggregates(skewed, ["key"], "id", {"n": F.count("*")})
    group_sizes = Counter(row[0] for row in SKEWED_ROWS)
    assert values(result_df, "id", "n") == [
        (row_id, group_sizes[key]) for key, row_id, _ in SKEWED_ROWS if key
    ]
    assert get_max_partition_rows(result_df) < group_sizes["hot"] / 2


def test_salted_join_returns_each_match_once_and_distributes_hot_key(spark, skewed):
    right_df = table(
        spark, "key string, other int", [("hot", 1), ("hot", 2), ("lonely", 3)]
    )
    joined_df = joins.join_salted(skewed, right_df, ["key"], "id")
    assert values(joined_df, "id", "other") == [
        (row[1], other) for row in members("hot") for other in (1, 2)
    ]
    assert get_max_partition_rows(joined_df) < len(members("hot"))


def test_quantiles_are_exact(spark, skewed):
    small_group_rows = [("four", 0, size) for size in (1, 2, 3, 4)] + [("one", 0, 9)]
    df = skewed.union(table(spark, "key string, id int, size int", small_group_rows))
    summary_df = quantiles.summarize_values(
        df, ["key"], "size", {"q1": 0.25, "q2": 0.5, "q3": 0.75}
    )
    actual = {
        key: quartiles
        for key, *quartiles in values(summary_df, "key", "q1", "q2", "q3")
    }
    assert actual.pop("four") == [1.25, 2.5, 3.75]
    assert actual.pop("one") == [9, 9, 9]
    for key in ("hot", "a", "b", None):
        assert actual[key] == list(
            numpy.quantile(
                [row[2] for row in members(key)], [0.25, 0.5, 0.75], method="weibull"
            )
        )


def test_chain_roots_resolves_long_chains(spark):
    edges = [(node, max(node - 1, 0)) for node in range(70)] + [
        (100, 100),
        (101, 100),
        (200, 999),
    ]
    roots_df = graphs.chain_roots(table(spark, "node int, parent int", edges))
    assert values(roots_df) == [(node, 0, node) for node in range(70)] + [
        (100, 100, 0),
        (101, 100, 1),
        (200, 999, 1),
    ]


def test_chain_roots_raises_on_cycle(spark):
    with pytest.raises(ValueError, match="cycle"):
        graphs.chain_roots(table(spark, "node int, parent int", [(1, 2), (2, 1)]))


@pytest.mark.parametrize("edges_per_task", [20, graphs.EDGES_PER_TASK])
def test_connected_components_on_path_star_and_ring_graphs(spark, edges_per_task):
    nodes = Random(3).sample(range(1000), 100)
    path = nodes[:60]
    star = nodes[60:90]
    ring = nodes[90:]
    edges = [
        *pairwise(path),
        *((star[0], leaf) for leaf in star),
        *pairwise([*ring, ring[0]]),
        (5000, 5000),
    ]
    expected = {
        node: min(component)
        for component in (path, star, ring)
        for node in component
        if node != min(component)
    }
    assert (
        dict(
            values(
                graphs.connected_components(
                    table(spark, "a int, b int", edges), edges_per_task
                )
            )
        )
        == expected
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark, skewed):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in skewed.inputFiles()
    )


def mock_spark_without_shared_dir(spark, master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={}, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )


def test_local_session_without_checkpoint_dir_falls_back_to_hadoop_tmp_dir(spark):
    scratch_root = scratch.get_scratch_root(
        mock_spark_without_shared_dir(spark, "local[2]")
    )
    assert scratch_root == "file:" + spark._jsc.hadoopConfiguration().get(
        "hadoop.tmp.dir"
    )


def test_cluster_with_local_file_system_requires_checkpoint_dir(spark):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(mock_spark_without_shared_dir(spark, "yarn"))


def test_operator_cleans_up_intermediates_and_scope_cleans_up_all_scratch_tables(spark):
    def list_scratch_dirs():
        return set(os.listdir(spark.conf.get("spark.checkpoint.dir")))

    double_ids = scratch.keeping_only_result(
        lambda df: scratch.materialize(df).selectExpr("2 * id AS id")
    )
    initial_dirs = list_scratch_dirs()
    with scratch.scratch_scope():
        assert values(double_ids(spark.range(2))) == [0, 2]
        assert len(list_scratch_dirs() - initial_dirs) == 1
        actions.run_concurrently(spark, lambda: scratch.materialize(spark.range(1)))
    assert list_scratch_dirs() == initial_dirs


def test_large_but_compressible_table_is_not_broadcast(spark):
    def get_join_plan(lookup_df):
        return (
            spark.range(10**7)
            .join(lookup_df, "id")
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    compressible_df = spark.range(0, 100, 1, 1).selectExpr(
        "id", "repeat('x', 100000) AS text"
    )
    assert "Broadcast" not in get_join_plan(
        joins.broadcast_if_measured_small(compressible_df)
    )
    assert "Broadcast" in get_join_plan(
        joins.broadcast_if_measured_small(compressible_df.limit(3))
    )


@pytest.mark.parametrize("words", [1, 2**18])
def test_anti_join_is_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", words)
    rows = SKEWED_ROWS + SKEWED_ROWS[:100]
    excluded_keys = [row[:2] for row in SKEWED_ROWS[::7]] * 2 + [("absent", 1)]
    remaining_df = joins.anti_join_keys(
        table(spark, "a string, b bigint, c int", rows),
        table(spark, "a string, b int", excluded_keys),
    )
    assert Counter(values(remaining_df)) == Counter(
        row for row in rows if row[:2] not in excluded_keys
    )
