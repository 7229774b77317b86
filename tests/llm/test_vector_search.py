import math

import numpy as np
import pytest

from crashlens.llm import queries, vector_search
from crashlens.llm.inner_products import Rotation, TopKInnerProducts
from crashlens.llm.vector_search import TilingConfig, top_inner_products
from crashlens.sources.inputs import table_path
from tests.llm.corpus import with_clashing_columns
from tests.rows import table, values

SMALL_TILES = TilingConfig(longest_size=80, block_size=100, shard_size=400, bands=4)


def make_vectors_df(spark, rows, element_type="bigint"):
    return table(spark, f"vec_id bigint, embedding array<{element_type}>", list(rows))


def brute_force_search(query_rows, corpus_rows, k):
    scores_by_query = {}
    for query_id, query in query_rows:
        for vec_id, vector in corpus_rows:
            if vec_id != query_id:
                score = sum(a * b for a, b in zip(query, vector, strict=False))
                scores = scores_by_query.setdefault(query_id, {})
                scores[vec_id] = max(score, scores.get(vec_id, score))
    return [
        (query_id, rank, *entry)
        for query_id, scores in sorted(scores_by_query.items())
        for rank, entry in enumerate(
            sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))[:k], 1
        )
    ]


def make_skewed_matrix(num_vectors, dimensions):
    """Generate vectors with widely varying norms, concentrated along a few non-axis-aligned directions."""
    rng = np.random.default_rng(1)
    basis = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[0]
    directions = (
        rng.normal(size=(num_vectors, dimensions))
        * 0.6 ** np.arange(dimensions)
        @ basis
    )
    return (100 * rng.lognormal(size=(num_vectors, 1)) * directions).astype(np.int64)


@pytest.mark.parametrize(
    "tiling", [SMALL_TILES, TilingConfig(longest_size=0, bands=1, leading_energy=0.3)]
)
def test_matches_brute_force_with_ties_and_heavily_duplicated_vector(spark, tiling):
    ternary_vectors = np.random.default_rng(2).integers(-1, 2, (150, 8))
    matrix = np.vstack(
        [make_skewed_matrix(250, 8), ternary_vectors, np.full((200, 8), 40)]
    )
    rows = list(
        zip(
            np.random.default_rng(3).permutation(600).tolist(),
            matrix.tolist(),
            strict=True,
        )
    )
    result_df = top_inner_products(
        make_vectors_df(spark, rows[::7]),
        make_vectors_df(spark, rows).repartition(3),
        5,
        tiling,
    )
    assert values(result_df) == brute_force_search(rows[::7], rows, 5)


def test_upper_bounds_hold_and_prune_most_exact_products():
    matrix = make_skewed_matrix(4000, 32)
    matrix = matrix[np.argsort(-np.linalg.norm(matrix, axis=1))]
    ids = np.arange(len(matrix))
    rotation = Rotation.of((matrix.T @ matrix).astype(float), 0.9)
    bound_vectors = rotation.outlines(matrix)
    assert rotation.leading <= 4
    assert (bound_vectors[::50] @ bound_vectors.T >= matrix[::50] @ matrix.T).all()

    def count_exact_products(rotation):
        top_k = TopKInnerProducts(
            ids[::50], matrix[::50], np.full(80, -np.inf), rotation, 5
        )
        top_k.offer(ids, matrix)
        return top_k.exact_products

    assert count_exact_products(rotation) < 0.01 * 80 * 4000
    assert count_exact_products(rotation) < count_exact_products(
        Rotation(np.eye(32), rotation.leading)
    )


def test_prunes_low_norm_vectors_before_shuffle(spark, monkeypatch):
    rows = [(vec_id, [vec_id, vec_id + 1]) for vec_id in range(1000)]
    original_search_tiles = vector_search._search_tiles
    shuffled_counts = []

    def search_tiles_spy(tiles_df, *args):
        shuffled_counts.append(tiles_df.count())
        return original_search_tiles(tiles_df, *args)

    monkeypatch.setattr(vector_search, "_search_tiles", search_tiles_spy)
    result_df = top_inner_products(
        make_vectors_df(spark, rows[100::100]), make_vectors_df(spark, rows), 3
    )
    assert values(result_df) == brute_force_search(rows[100::100], rows, 3)
    assert shuffled_counts[0] < 100


def test_handles_edge_case_rows_and_drops_invalid_ones(spark):
    valid_rows = [
        (1, [1.5, 2.0]),
        (1, [1.5, 2.0]),
        (2, [-3.0]),
        (2, [0.5, 0.0, 4.0]),
        (3, []),
        (-4, [0.0]),
        (5, [-1.0]),
    ]
    invalid_rows = [
        (None, [9.0]),
        (6, None),
        (7, [None, 9.0]),
        (8, [math.nan]),
        (9, [math.inf]),
        (10, [-math.inf]),
    ]
    vectors_df = with_clashing_columns(
        make_vectors_df(spark, valid_rows + invalid_rows, "double")
    )
    vectors_df = vectors_df.selectExpr("*", "1 AS vector", "2 AS length")
    assert values(top_inner_products(vectors_df, vectors_df, 3)) == brute_force_search(
        valid_rows, valid_rows, 3
    )


def test_query_rounds_down_and_drops_non_finite_vectors(spark, tmp_path):
    rows = [
        (0, [0.5, -0.001]),
        (1, [0.999, 1.0]),
        (2, [math.nan, 1.0]),
        (3, [math.inf, 1.0]),
        (4, [None]),
        (50, None),
    ]
    make_vectors_df(spark, rows, "float").write.parquet(
        table_path(tmp_path, "embeddings")
    )
    assert values(queries.nearest_vectors(spark, str(tmp_path))) == [
        (0, 1, 1, 128 * 255 - 256)
    ]


def test_empty_input_returns_no_rows(spark):
    single_row_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    for queries_df, corpus_df in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (empty_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert values(top_inner_products(queries_df, corpus_df, 5)) == []


def test_large_scores_are_exact_and_potential_overflow_raises(spark):
    rows = [(vec_id, [2**31, vec_id]) for vec_id in range(1, 9)]
    assert values(
        top_inner_products(
            make_vectors_df(spark, rows), make_vectors_df(spark, rows), 2
        )
    ) == brute_force_search(rows, rows, 2)
    with pytest.raises(ValueError, match="may not fit"):
        top_inner_products(
            make_vectors_df(spark, rows), make_vectors_df(spark, [(0, [2**40])]), 2
        )
