import math
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from crashlens.llm import queries, simhash
from crashlens.llm.decontamination import (
    SearchConfig,
    drop_contaminated,
    find_benchmark_passages,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    benchmark,
    documents,
    edited,
    generate_words,
    read_stored_rows,
    with_clashing_columns,
)
from tests.rows import table, values


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def split_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(words):
    return Counter(tuple(words[start : start + 5]) for start in range(len(words) - 4))


class BruteForceMatcher:
    def __init__(self, items):
        self.items = items
        self.multisets = [shingles(item) for item in items]
        self.having = Counter(
            shingle for multiset in self.multisets for shingle in multiset
        )

    def weight(self, multiset):
        inverse_freqs = (
            (n, len(self.items) / self.having.get(shingle, 1))
            for shingle, n in multiset.items()
        )
        return sum(
            n * math.ceil(1000 * math.log1p(inverse_freq))
            for n, inverse_freq in inverse_freqs
        )

    def similarity(self, item_id, passage):
        item_shingles = self.multisets[item_id]
        passage_shingles = shingles(passage)
        return self.weight(item_shingles & passage_shingles) / self.weight(
            item_shingles | passage_shingles
        )

    def items_in(self, words):
        """Yield the IDs of items with a similarity of at least 0.75 at any alignment with `words`."""
        doc_shingles = shingles(words).keys()
        for item_id, item in enumerate(self.items):
            ends = (
                range(1, len(words) + len(item))
                if doc_shingles & self.multisets[item_id].keys()
                else ()
            )
            if any(
                self.similarity(item_id, words[max(end - len(item), 0) : end]) >= 0.75
                for end in ends
            ):
                yield item_id


def test_fingerprint_is_bitwise_majority_of_window(spark):
    rng = Random(1)
    hashes = [to_signed_int64(rng.getrandbits(64)) for _ in range(1100)] + [-1] * 130
    windows = [(0, 1), (2, 6), (4, 13), (0, simhash.MAX_WINDOW)]
    fingerprints_df = simhash.compute_window_fingerprints(
        table(spark, "features array<bigint>", [(hashes,)]), windows, step=8
    )

    def bitwise_majority(start, size):
        bit_counts = (
            sum(value >> bit & 1 for value in hashes[start : start + size])
            for bit in range(64)
        )
        return to_signed_int64(
            sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > size)
        )

    spans = [
        (tile + offset, size)
        for tile in range(0, len(hashes), 8)
        for offset, size in windows
    ]
    assert values(fingerprints_df) == sorted(
        (*span, bitwise_majority(*span)) for span in spans
    )


@pytest.mark.parametrize("radius", [0, 3, 8])
def test_fingerprints_within_hamming_radius_share_an_lsh_key(spark, radius):
    rng = Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(400)]
    rows = [
        (
            12,
            to_signed_int64(fp),
            to_signed_int64(
                fp ^ sum(1 << bit for bit in rng.sample(range(64), radius))
            ),
        )
        for fp in fingerprints
    ]
    pairs_df = table(spark, "size int, fingerprint bigint, near bigint", rows)
    index_df = simhash.with_lsh_keys(pairs_df, simhash.generate_block_variants(radius))
    probe_df = simhash.with_lsh_keys(
        pairs_df.withColumn("fingerprint", F.col("near")), simhash.EXACT_BLOCK_VARIANTS
    )
    assert set(
        values(index_df.join(probe_df, ["near", "key"], "left_semi"), *pairs_df.columns)
    ) == set(rows)


def test_finds_all_verbatim_and_most_edited_copies_with_exact_similarity(spark):
    rng = Random(2)
    template = generate_words(rng, 40)
    items = [
        generate_words(rng, length)
        for length in (5, 7, 8, 15, 16, 31, 32, 45, 50, 55, 63, 300)
    ]
    items += [template + generate_words(rng, 4) for _ in range(6)]
    passages = [item for item in items[:12] for _ in range(8)]
    num_verbatim = len(passages)
    passages += [
        edited(rng, item, len(item) // 45) for item in items[7:12] for _ in range(20)
    ]
    passages += [
        items[10][:30],
        generate_words(rng, 20) + template + generate_words(rng, 20),
        [],
    ]
    texts = [
        generate_words(rng, n % 8) + words + generate_words(rng, n % 3)
        for n, words in enumerate(passages)
    ]

    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    config = SearchConfig(index_rows_per_pass=40_000)
    matches = values(
        find_benchmark_passages(
            docs_df, benchmark(spark, enumerate(map(" ".join, items))), config
        )
    )
    matcher = BruteForceMatcher(items)
    actual = {match[:2] for match in matches}
    expected = {
        (doc_id, item_id)
        for doc_id, words in enumerate(texts)
        for item_id in matcher.items_in(words)
    }
    assert [match for match in matches if match[4] == 1] == [
        (n, n // 8, n % 8, len(items[n // 8]), 1) for n in range(num_verbatim)
    ]
    for doc_id, item_id, start, length, similarity in matches:
        assert similarity == pytest.approx(
            matcher.similarity(item_id, texts[doc_id][start : start + length])
        )
    assert actual <= expected
    assert len(actual) - num_verbatim >= 0.9 * (len(expected) - num_verbatim) > 80
    assert max(actual)[0] < len(texts) - 3


def test_multi_pass_search_matches_single_pass(spark):
    rng = Random(5)
    items = [generate_words(rng, 50 + i % 12) for i in range(60)]
    texts = [
        generate_words(rng, i % 8) + edited(rng, item, i % 2)
        for i, item in enumerate(items)
    ]
    input_dfs = documents(spark, enumerate(map(" ".join, texts))), benchmark(
        spark, enumerate(map(" ".join, items))
    )
    matches = values(
        find_benchmark_passages(*input_dfs, SearchConfig(index_rows_per_pass=30_000))
    )
    assert matches == values(find_benchmark_passages(*input_dfs))
    assert sum(match[4] == 1 for match in matches) == 30
    assert sum(match[4] < 1 for match in matches) >= 27


def test_query_returns_exactly_the_quoted_benchmark_items(spark, medium_dir):
    def read_normalized_texts(table_name, id_col):
        return [
            (row_id, f" {' '.join(split_words(text))} ")
            for row_id, text in read_stored_rows(medium_dir, table_name, id_col, "text")
        ]

    items = read_normalized_texts("benchmark", "item_id")
    expected = [
        (doc_id, item_id)
        for doc_id, text in read_normalized_texts("documents", "doc_id")
        for item_id, item_text in items
        if item_text in text
    ]
    assert values(
        queries.benchmark_passages(spark, medium_dir), "doc_id", "item_id"
    ) == sorted(expected)


def test_drop_contaminated_matches_on_full_text_ignoring_case_and_id(spark):
    rng = Random(3)
    item = "Which made-up river flows past the old mill, and why?"
    long_text = " ".join(generate_words(rng, 100_000))
    items_df = benchmark(
        spark, [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "?")]
    )
    rows = [
        (1, f"{long_text} {item.upper()}"),
        (2, long_text),
        (3, item),
        (3, item),
        (3, "clean"),
        (None, item),
        (None, "clean"),
    ]
    clean_df = drop_contaminated(
        with_clashing_columns(
            documents(spark, [*rows, *enumerate(EDGE_CASE_TEXTS, 10)])
        ),
        items_df,
    )
    assert values(clean_df, "doc_id") == [
        2,
        3,
        *range(10, 10 + len(EDGE_CASE_TEXTS)),
        None,
    ]
    assert_clashing_columns_preserved(clean_df)


def test_empty_benchmark_drops_no_rows(spark):
    assert values(
        drop_contaminated(documents(spark, [(1, "some words")]), benchmark(spark, [])),
        "doc_id",
    ) == [1]


def test_empty_documents_table_returns_no_matches(spark):
    assert (
        values(
            find_benchmark_passages(
                documents(spark, []), benchmark(spark, [(1, "some words")])
            )
        )
        == []
    )


def test_short_items_match_verbatim_and_first_occurrence_is_reported(spark):
    items = ["Who wrote Moby Dick?", "Ox", "go on", "la la la la la la"]
    texts = [
        "So, who wrote Moby Dick then? An ox, an OX.",
        "Who wrote Moby? Go, oxen, on!",
        "go on " + "la " * 3000,
    ]
    matches_df = find_benchmark_passages(
        documents(spark, enumerate(texts)), benchmark(spark, enumerate(items))
    )
    assert values(matches_df) == [
        (0, 0, 1, 4, 1),
        (0, 1, 7, 1, 1),
        (2, 2, 0, 2, 1),
        (2, 3, 2, 6, 1),
    ]


def test_finds_all_edited_copies_of_items_much_longer_than_window(spark):
    rng = Random(4)
    items = [generate_words(rng, length) for length in (200, 400, 1000)]
    texts = [
        generate_words(rng, n) + edited(rng, item, len(item) // 37)
        for item in items
        for n in range(20)
    ]
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    matches_df = find_benchmark_passages(
        docs_df, benchmark(spark, enumerate(map(" ".join, items)))
    )
    assert values(matches_df, "doc_id", "item_id") == [
        (doc_id, doc_id // 20) for doc_id in range(60)
    ]
