"""Graph traversal to arbitrary depth, in a number of iterations logarithmic in the depth."""

import pyarrow
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.plans.joins import join_salted, with_group_aggregates
from crashlens.plans.scratch import keeping_only_result, materialize

EDGES_PER_TASK = 500_000


def extend_paths(paths_df: DataFrame, known_paths_df: DataFrame) -> DataFrame:
    """Extend each path (`node`, `root`, `hops`, `finished`) with the known path from its `root`, or mark it finished."""
    next_paths_df = known_paths_df.toDF(
        "root", "next_root", "next_hops", "next_finished"
    )
    return join_salted(paths_df, next_paths_df, ["root"], "node", "left").selectExpr(
        "node",
        "coalesce(next_root, root) AS root",
        "hops + coalesce(next_hops, 0) AS hops",
        "coalesce(next_finished, true) AS finished",
    )


@keeping_only_result
def chain_roots(links: DataFrame) -> DataFrame:
    """Return the `root` of each `node` in a forest of (`node`, `parent`) links, and the number of `hops` to it.

    A root is its own parent or has no row. Uses pointer jumping: each iteration doubles the length of unfinished paths.
    """
    paths_df = materialize(
        links.selectExpr(
            "node",
            "parent AS root",
            "bigint(node != parent) AS hops",
            "node = parent AS finished",
        )
    )
    finished_df = paths_df.where("finished")
    prev_unfinished_count = None
    while unfinished_count := (unfinished_df := paths_df.where("NOT finished")).count():
        if unfinished_count == prev_unfinished_count:
            raise ValueError(f"{unfinished_count} links lead into a cycle")
        paths_df = materialize(
            extend_paths(unfinished_df, finished_df.union(unfinished_df))
        )
        finished_df = finished_df.union(paths_df.where("finished"))
        prev_unfinished_count = unfinished_count
    return finished_df.drop("finished")


@keeping_only_result
def _contract_local_components(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Contract the components within each partition into stars using union-find, like a map-side combiner."""

    def contract_partition(batches):
        parents = {}

        def find_root(node):
            while (parent := parents.get(node, node)) != node:
                parents[node] = node = parents.get(parent, parent)
            return node

        def flush_star_edges(schema):
            nodes = list(parents)
            roots = [find_root(node) for node in nodes]
            parents.clear()
            return pyarrow.record_batch([nodes, roots], schema=schema)

        for batch in batches:
            for edge in zip(*batch.to_pydict().values(), strict=True):
                min_root, max_root = sorted(map(find_root, edge))
                if min_root != max_root:
                    parents[max_root] = min_root
            if len(parents) >= edges_per_task:
                yield flush_star_edges(batch.schema)
        if parents:
            yield flush_star_edges(batch.schema)

    materialized_df = materialize(edges)
    return materialized_df.coalesce(
        materialized_df.count() // edges_per_task + 1
    ).mapInArrow(contract_partition, materialized_df.schema)


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], "other", {"smallest": F.min(F.least("node", "other"))}
    )


def _large_star(edges: DataFrame) -> DataFrame:
    bidirectional_df = edges.union(edges.select("other", "node"))
    larger_neighbours_df = _with_smallest_neighbour(bidirectional_df).where(
        "other > node"
    )
    return larger_neighbours_df.selectExpr(
        "other AS node", "smallest AS other"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    relinked_df = _with_smallest_neighbour(edges).selectExpr(
        "explode(array(node, other)) AS node", "smallest AS other"
    )
    return relinked_df.where("node != other").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints_df = edges.selectExpr(
        "stack(2, node, true, other, false) AS (node, is_leaf)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(F.expr("any(is_leaf) AND count(*) > 1").alias("inner"))
        .where("inner")
        .isEmpty()
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` of a two-column undirected edge list to the `smallest` node in its component, omitting that node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    edges = _contract_local_components(edges.toDF("node", "other"), edges_per_task)
    while not _is_star_forest(edges):
        edges = _contract_local_components(
            _small_star(_large_star(edges)), edges_per_task
        )
    return edges.toDF("node", "smallest")
