from functools import partial
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa

from crashlens.llm import near_dedup, queries
from crashlens.llm.minhash import MinHash
from crashlens.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from crashlens.plans.scratch import materialize
from tests.llm.corpus import (
    NO_BREAK_SPACE,
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    edited,
    generate_words,
    with_clashing_columns,
)
from tests.rows import values


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_near_dedup(texts):
    shingle_sets = [shingles(text) for text in texts]
    components = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            shingle_sets[a]
            and components[a] != components[b]
            and 100 * len(shingle_sets[a] & shingle_sets[b])
            >= 75 * len(shingle_sets[a] | shingle_sets[b])
        ):
            low, high = sorted((components[a], components[b]))
            components = [
                low if component == high else component for component in components
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), component, doc_id == component)
        for doc_id, component in enumerate(components)
    ]


def test_transitive_chains_loose_clusters_and_borderline_pairs_match_brute_force(spark):
    rng = Random(1)
    base, chain, borderline, long_doc = (
        generate_words(rng, count) for count in (100, 500, 104, 60_000)
    )
    slots = [generate_words(rng, 2) for _ in range(8)]
    word_lists = [
        *(edited(rng, base, rng.randint(0, 5)) for _ in range(60)),
        *(chain[start : start + 100] for start in range(0, 400, 12)),
        *(
            [
                word
                for i, slot in enumerate(slots)
                for word in (rng.choice(slot), *long_doc[i * 6 :][:6])
            ]
            for _ in range(60)
        ),
        borderline,
        borderline[:79],
        borderline[26:],
        long_doc,
        edited(rng, long_doc, 500),
        long_doc[:30_000] + generate_words(rng, 30_000),
    ]
    texts = (
        [" ".join(words) for words in word_lists]
        + EDGE_CASE_TEXTS * 2
        + ["ONE\n", "É", "é", "a b", f"a{NO_BREAK_SPACE}b"]
    )
    rng.shuffle(texts)
    assert values(
        mark_near_duplicates(documents(spark, enumerate(texts)), block_shingles=2000)
    ) == brute_force_near_dedup(texts)


def test_large_cluster_and_shared_passage_generate_few_pairs(spark, monkeypatch):
    rng, pair_counts = Random(2), []
    base = generate_words(rng, 120)
    passage = generate_words(rng, 85)
    cluster_docs = [edited(rng, base, 1 + i % 5) for i in range(900)]
    shared_passage_docs = [passage + generate_words(rng, 20) for _ in range(900)]

    def spy_pairs(original_func, *args):
        pairs_df = materialize(original_func(*args))
        pair_counts.append(pairs_df.count())
        return pairs_df

    for name in ("_leader_pairs", "_tile_links"):
        monkeypatch.setattr(
            near_dedup, name, partial(spy_pairs, getattr(near_dedup, name))
        )
    texts = [" ".join(words) for words in cluster_docs + shared_passage_docs]
    marked_rows = values(mark_near_duplicates(documents(spark, enumerate(texts))))
    assert marked_rows[:900] == brute_force_near_dedup(texts[:900])
    assert all(kept for *_, kept in marked_rows[900:])
    assert sum(pair_counts) < 10 * len(texts)


def test_sketches_prune_templated_texts_before_shingle_sets_are_shuffled(
    spark, monkeypatch
):
    rng = Random(5)
    original_filter = near_dedup._with_sets_if_close
    row_counts = []
    slots = [
        ([f"value{i}x{n}" for n in range(6)], generate_words(rng, 9)) for i in range(20)
    ]
    texts = [
        " ".join(
            word
            for choices, fixed_words in slots
            for word in (rng.choice(choices), *fixed_words)
        )
        for _ in range(1000)
    ]

    def spy_filter(candidates_df, *args):
        with_sets_df = original_filter(candidates_df, *args)
        row_counts.extend((candidates_df.count(), with_sets_df.count()))
        return with_sets_df

    monkeypatch.setattr(near_dedup, "_with_sets_if_close", spy_filter)
    assert values(
        mark_near_duplicates(documents(spark, enumerate(texts)))
    ) == brute_force_near_dedup(texts)
    num_sketch_rows, num_set_rows = row_counts
    assert num_set_rows < 2 * len(texts) < num_sketch_rows / 10


def test_empty_input_returns_no_rows(spark):
    assert values(mark_near_duplicates(documents(spark, []))) == []


def test_drop_near_duplicates_keeps_smallest_id_and_rows_without_words_or_id(spark):
    words = generate_words(Random(3), 80)
    text = " ".join(words)
    near_duplicate = " ".join(words[:-1])
    rows = [
        (5, text),
        (2, near_duplicate),
        (2, near_duplicate),
        (9, text),
        (9, text),
        (None, text),
        (3, None),
        (4, None),
        (6, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(documents(spark, rows))
    )
    assert values(deduplicated_df, "doc_id") == [2, 2, 3, 4, 6, None]
    assert_clashing_columns_preserved(deduplicated_df)


def test_odd_sketch_xor_estimates_jaccard_similarity():
    rng, minhash = Random(4), MinHash()
    errors = []
    for num_edits in range(0, 60):
        words = generate_words(rng, 1000)
        text = " ".join(words)
        edited_text = " ".join(edited(rng, words, num_edits))
        sketches = np.array(
            minhash.sketch(pa.array([text.encode(), edited_text.encode()]))[
                3
            ].to_pylist()
        ).view(np.uint64)
        distance = np.bitwise_count(sketches[0] ^ sketches[1]).sum()
        num_bits = 64 * minhash.sketch_words
        similarity = len(shingles(text) & shingles(edited_text)) / len(
            shingles(text) | shingles(edited_text)
        )
        errors.append(
            1
            + num_bits / (4 * minhash.samples) * np.log(1 - 2 * distance / num_bits)
            - similarity
        )
        assert similarity < 0.75 or distance <= minhash.max_sketch_distance
    assert abs(np.mean(errors)) < 0.01
    assert np.std(errors) < 0.04
