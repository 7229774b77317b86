import hashlib
import math
import zlib
from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from crashlens.llm import head_vocabulary, queries
from crashlens.llm.head_vocabulary import HeadVocabulary, build_head_vocabulary
from crashlens.llm.resampling import (
    DEFAULT_RESAMPLING_CONFIG,
    ResamplingConfig,
    rank_by_importance,
    resample,
)
from crashlens.llm.terms import Terms
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    benchmark,
    documents,
    extract_reference_terms,
    generate_prose,
    read_stored_rows,
    with_clashing_columns,
)
from tests.rows import values


def extract_terms(texts):
    return Terms.of(pa.array([text.encode() for text in texts], pa.binary()))


def compute_ngram_buckets(text, ngram_sizes=(1, 2, 3)):
    words = extract_reference_terms(text)
    return [
        zlib.crc32(b" ".join(words[i : i + n])) % 10_000
        for n in ngram_sizes
        for i in range(len(words) - n + 1)
    ]


def brute_force_resample(rows, target_texts, config=DEFAULT_RESAMPLING_CONFIG):
    source_counts = Counter(
        bucket for _, text in rows for bucket in compute_ngram_buckets(text)
    )
    target_counts = Counter(
        bucket for text in target_texts for bucket in compute_ngram_buckets(text)
    )
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000

    def log_ratio(bucket):
        return math.floor(
            1000
            * math.log(
                (target_counts[bucket] + 1)
                * source_total
                / ((source_counts[bucket] + 1) * target_total)
            )
        )

    def gumbel_noise(doc_id):
        hash_value = int(
            hashlib.sha256(f"{config.seed}:{doc_id}".encode()).hexdigest()[:8], 16
        )
        return math.floor(-1000 * math.log(-math.log((hash_value + 0.5) / 2**32)))

    results = []
    for doc_id, text in rows:
        weight = sum(map(log_ratio, compute_ngram_buckets(text)))
        score = None if doc_id is None else weight + gumbel_noise(doc_id)
        results.append(
            [
                doc_id,
                len(compute_ngram_buckets(text)),
                weight,
                score,
                None,
                len(extract_reference_terms(text)),
            ]
        )
    eligible = [
        row for row in results if row[0] is not None and row[5] >= config.min_words
    ]
    eligible.sort(key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(eligible[: len(eligible) * config.percent // 100], 1):
        row[4] = rank
    return Counter(map(tuple, results))


@given(st.lists(st.text("abAZ9é語 _@[`{\n\x00", max_size=30), max_size=6), st.randoms())
def test_buckets_match_ngram_crc_for_any_head_vocabulary(texts, rng):
    words = [
        word
        for word in sorted(
            {word for text in texts for word in extract_reference_terms(text)}
        )
        if len(word) <= 32
    ]
    words = [word for word in words if rng.random() < 0.6]
    bigrams = [
        (first, second) for first in words for second in words if rng.random() < 0.5
    ]
    features = HeadVocabulary(words, bigrams, 10_000).features(extract_terms(texts), 4)
    for ngram_size, (_, buckets) in enumerate(features, 1):
        assert buckets.tolist() == [
            bucket
            for text in texts
            for bucket in compute_ngram_buckets(text, [ngram_size])
        ]


def test_hashes_only_words_outside_head_vocabulary(spark, monkeypatch):
    rows = [(doc_id, f"the old mill {'x' * 40} rare{doc_id}") for doc_id in range(40)]
    vocabulary = build_head_vocabulary(documents(spark, rows).repartition(3), 3, 10_000)
    original_crcs = head_vocabulary._crcs
    hashed_words = []
    monkeypatch.setattr(
        head_vocabulary,
        "_crcs",
        lambda texts, *states: hashed_words.extend(texts)
        or original_crcs(texts, *states),
    )
    list(vocabulary.features(extract_terms(["The old mill, the mill pond"]), 3))
    assert {word.strip() for word in hashed_words} == {b"pond"}


def test_query_matches_brute_force(spark, medium_dir):
    rows = read_stored_rows(medium_dir, "documents", "doc_id", "text")
    target_rows = read_stored_rows(medium_dir, "benchmark", "text")
    assert Counter(
        values(queries.importance_sample(spark, medium_dir))
    ) == brute_force_resample(rows, [t for (t,) in target_rows])


@pytest.mark.parametrize(
    "target", [["ba ke li", "ba ke li", None, "", "Straße ΣΟΦΟΣ"], []]
)
def test_edge_case_rows_match_brute_force(spark, target):
    rng = Random(1)
    config = ResamplingConfig(percent=60, min_words=3, head_size=50)
    duplicate_text = generate_prose(rng, 3)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (-20, generate_prose(rng, 15_000)),
        (21, duplicate_text),
        (21, duplicate_text),
        (None, duplicate_text),
    ]
    docs_df, target_df = map(
        with_clashing_columns,
        (documents(spark, rows), benchmark(spark, enumerate(target))),
    )
    assert Counter(
        values(rank_by_importance(docs_df, target_df, config))
    ) == brute_force_resample(rows, target, config)


def test_breaks_score_ties_by_lowest_doc_id(spark):
    rows = [(doc_id, "one and the same") for doc_id in range(600)]
    config = ResamplingConfig(percent=50, min_words=1)
    docs_df = documents(spark, rows).repartition(4)
    ranked = values(
        rank_by_importance(docs_df, benchmark(spark, [(1, "same")]), config)
    )
    assert len({score for _, _, _, score, rank, _ in ranked if rank}) < 300
    assert Counter(ranked) == brute_force_resample(rows, ["same"], config)


def test_sample_favors_target_distribution_and_preserves_columns(spark):
    rng = Random(2)

    def generate_recipe_text():
        return " ".join(
            rng.choices(["stir", "flour", "into", "the", "warm", "milk"], k=30)
        )

    rows = [
        (doc_id, generate_recipe_text() if doc_id % 10 == 0 else generate_prose(rng, 6))
        for doc_id in range(200)
    ]
    target_df = benchmark(
        spark, [(item_id, generate_recipe_text()) for item_id in range(300)]
    )
    sampled_df = resample(with_clashing_columns(documents(spark, rows)), target_df)
    assert [doc_id % 10 for doc_id in values(sampled_df, "doc_id")] == [0] * 10
    assert_clashing_columns_preserved(sampled_df)


def test_empty_input_returns_no_rows(spark):
    assert (
        values(
            rank_by_importance(
                documents(spark, []), benchmark(spark, [(1, "some words")])
            )
        )
        == []
    )
