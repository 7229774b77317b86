import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa

from crashlens.llm import lexical_search, queries
from crashlens.llm.bit_slices import Block, build_signature_blocks, hash_terms
from crashlens.llm.lexical_search import TextIndex, search
from crashlens.llm.terms import Terms
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    benchmark,
    documents,
    extract_reference_terms,
    generate_prose,
    with_clashing_columns,
)
from tests.rows import values


def brute_force_search(items, rows, k, k1_tenths=12, b_percent=25):
    docs = [
        (doc_id, Counter(extract_reference_terms(text)))
        for doc_id, text in rows
        if extract_reference_terms(text)
    ]
    doc_freqs = Counter(term for _, counts in docs for term in counts)
    total_terms = sum(counts.total() for _, counts in docs)

    def bm25_score(terms, counts):
        length_norm = k1_tenths * (
            100 - b_percent + b_percent * counts.total() * len(docs) // total_terms
        )
        return sum(
            math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + length_norm))
            for term in terms
        )

    results = Counter()
    for item_id, text in items:
        terms = extract_reference_terms(text)
        scored_docs = [
            (doc_id, score)
            for doc_id, counts in docs
            if (score := bm25_score(terms, counts))
        ]
        scored_docs.sort(key=lambda entry: (-entry[1], entry[0] is None, entry[0] or 0))
        results.update(
            (item_id, rank, *entry) for rank, entry in enumerate(scored_docs[:k], 1)
        )
    return results


def test_bit_slices_upper_bound_term_frequencies_with_low_false_positive_rate():
    rng = Random(1)
    texts = [
        "",
        "ba " * 500,
        *(generate_prose(rng, rng.choice([1, 1, 1, 1, 5, 60])) for _ in range(1800)),
    ]
    counts = [Counter(extract_reference_terms(text)) for text in texts]
    query_terms = [term for term, _ in sum(counts[:50], Counter()).most_common(300)]
    indexed_docs, false_positives = [], []
    for doc_indices, block in build_signature_blocks(Terms.of(pa.array(texts))):
        block = Block.from_bytes(block.lengths, block.slices.tobytes())
        upper_bounds = np.take_along_axis(
            block.frequency_limits(),
            block.tiers_reached(hash_terms(query_terms)),
            axis=0,
        )
        true_freqs = np.array(
            [
                [counts[doc_index][term] for doc_index in doc_indices]
                for term in query_terms
            ]
        )
        assert (upper_bounds >= true_freqs).all()
        indexed_docs += doc_indices.tolist()
        false_positives += (upper_bounds[true_freqs == 0] > 0).tolist()
    assert sorted(indexed_docs) == list(range(1, len(texts)))
    assert 0 < np.mean(false_positives) < 0.004


def test_batched_search_on_saved_index_matches_brute_force_with_many_duplicates(
    spark, tmp_path
):
    rng = Random(2)
    duplicate_text = generate_prose(rng, 4)
    rows = [
        (i, duplicate_text if i % 3 == 0 else generate_prose(rng, rng.randint(1, 30)))
        for i in range(450)
    ]
    items = [
        (0, duplicate_text),
        (1, "ba BA ba ke"),
        (2, "unheard"),
        *((i, generate_prose(rng, 2)) for i in range(3, 12)),
    ]
    docs_df = documents(spark, rows).repartition(3)
    TextIndex.of(docs_df).save(str(tmp_path))
    result_df = search(
        benchmark(spark, items),
        TextIndex.load(docs_df, str(tmp_path)),
        7,
        terms_per_batch=300,
        b_percent=75,
    )
    assert Counter(values(result_df)) == brute_force_search(
        items, rows, 7, b_percent=75
    )


def test_signatures_prune_most_documents(spark, monkeypatch):
    rng = Random(3)
    original_best_of = lexical_search._best_of
    candidate_counts = []
    rows = [(i, generate_prose(rng, 10)) for i in range(2000)]
    items = [(i, generate_prose(rng, 3)) for i in range(5)]

    def spy_best_of(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_best_of(candidates_df, *args)

    monkeypatch.setattr(lexical_search, "_best_of", spy_best_of)
    result_df = search(benchmark(spark, items), TextIndex.of(documents(spark, rows)), 5)
    assert Counter(values(result_df)) == brute_force_search(items, rows, 5)
    assert max(candidate_counts) < 0.02 * len(rows) * len(items)


def test_edge_case_rows_match_brute_force(spark):
    long_text = generate_prose(Random(4), 15_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (-20, f"{long_text} ending"),
        (21, "one"),
        (21, "one"),
        (21, "one two"),
        (None, "one"),
    ]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "ENDING"),
        (21, long_text),
        (None, "two"),
    ]
    items_df = with_clashing_columns(
        benchmark(spark, [*items, items[4], (22, "one"), (22, "two")])
    )
    result_df = search(
        items_df, TextIndex.of(with_clashing_columns(documents(spark, rows))), 4
    )
    assert Counter(values(result_df)) == brute_force_search(
        [*items, (22, "one two")], rows, 4
    )


def test_empty_inputs_return_no_rows(spark):
    for items, rows in (([(1, "word")], []), ([], [(1, "word")])):
        assert (
            values(
                search(benchmark(spark, items), TextIndex.of(documents(spark, rows)))
            )
            == []
        )
