"""Feature hashing for word n-grams, using precomputed CRC states to avoid reading most of their bytes.

An n-gram's bucket is the CRC-32 of its space-joined words, modulo the number of buckets. Because the CRC is linear,
the CRC of a concatenation can be derived from the prefix's state and the suffix's state and length. States are
precomputed for frequent (head) words, so appending one takes four table lookups. Frequent bigrams have both their state
and bucket precomputed. Only infrequent (tail) words are hashed directly. All three paths produce the same bucket, so
the contents of the head vocabulary affect only performance.
"""

import zlib
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.batches import to_bytes_list, summarize_texts
from crashlens.llm.terms import Terms
from crashlens.plans.ranking import top_n_per_group

MAX_HEAD_WORD_LENGTH = 32  # in bytes; together with the entry count, this bounds the size of the head vocabulary

_COUNTS_SCHEMA = pa.schema(
    {"first": pa.large_binary(), "second": pa.large_binary(), "times": pa.int64()}
)


@cache
def _build_crc_advance_tables() -> np.ndarray:
    """Build tables that advance a CRC state past a space and a word, indexed by word length, state byte and value."""
    states = [
        value << 8 * byte_index for byte_index in range(4) for value in range(256)
    ]
    paddings = (bytes(1 + length) for length in range(MAX_HEAD_WORD_LENGTH + 1))
    return np.array(
        [
            zlib.crc32(zeros, state) ^ zlib.crc32(zeros)
            for zeros in paddings
            for state in states
        ],
        np.uint32,
    )


def _crcs(*texts_and_states: Sequence) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, *texts_and_states), np.uint32)


def _places(values: pa.Array | np.ndarray, among: pa.Array) -> np.ndarray:
    """Return the index of each value in `among`, or -1 if it is absent."""
    return pc.index_in(values, among).fill_null(-1).to_numpy().astype(np.int64)


class HeadVocabulary:
    """Precomputed CRC states for frequent words, and states and buckets for frequent bigrams of those words."""

    def __init__(
        self,
        words: Sequence[bytes],
        bigrams: Sequence[tuple[bytes, bytes]],
        num_buckets: int,
    ) -> None:
        word_ids = {word: word_id for word_id, word in enumerate(words)}
        bigrams = [
            (first, second)
            for first, second in bigrams
            if first in word_ids and second in word_ids
        ]
        self.buckets = num_buckets
        self._words = pa.array(words, pa.large_binary())
        self._word_states = _crcs(words)
        self._appended_states = _crcs([b" " + word for word in words])
        self._advance_tables = np.array(
            [len(word) * 4 * 256 for word in words], np.uint32
        )
        self._pairs = pa.array(
            [word_ids[first] << 32 | word_ids[second] for first, second in bigrams],
            pa.int64(),
        )
        self._pair_states = _crcs([b" ".join(bigram) for bigram in bigrams])
        self._pair_buckets = self._pair_states % num_buckets

    def _after_head_words(self, states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        table_offsets = self._advance_tables[word_ids]
        result = self._appended_states[word_ids]
        for byte_index in range(4):
            result ^= _build_crc_advance_tables()[
                table_offsets + 256 * byte_index + (states >> 8 * byte_index & 0xFF)
            ]
        return result

    def features(
        self, terms: Terms, max_ngram_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and buckets of all n-grams, for each n from 1 to `max_ngram_size`."""
        word_ids = _places(terms.distinct, self._words)
        is_tail = word_ids < 0
        tail_words = to_bytes_list(terms.distinct.filter(is_tail))
        word_states = np.empty(len(word_ids), np.uint32)
        suffixes = np.empty(len(word_ids), object)
        word_states[~is_tail], word_states[is_tail] = self._word_states[
            word_ids[~is_tail]
        ], _crcs(tail_words)
        suffixes[is_tail] = np.fromiter((b" " + word for word in tail_words), object)

        states = word_states[terms.codes]
        word_ids = word_ids[terms.codes]
        buckets = states % self.buckets
        yield np.arange(len(states)), buckets.copy()
        for ngram_size in range(2, max_ngram_size + 1):
            starts = uncached = terms.run_starts(ngram_size)
            if ngram_size == 2:
                bigram_ids = _places(
                    word_ids[starts] << 32 | word_ids[starts + 1], self._pairs
                )
                cached = starts[bigram_ids >= 0]
                uncached = starts[bigram_ids < 0]
                bigram_ids = bigram_ids[bigram_ids >= 0]
                states[cached], buckets[cached] = (
                    self._pair_states[bigram_ids],
                    self._pair_buckets[bigram_ids],
                )
            last_word_ids = word_ids[uncached + ngram_size - 1]
            head_starts = uncached[last_word_ids >= 0]
            tail_starts = uncached[last_word_ids < 0]
            states[head_starts] = self._after_head_words(
                states[head_starts], last_word_ids[last_word_ids >= 0]
            )
            states[tail_starts] = _crcs(
                suffixes[terms.codes[tail_starts + ngram_size - 1]],
                states[tail_starts].tolist(),
            )
            buckets[uncached] = states[uncached] % self.buckets
            yield starts, buckets[starts]


def _most_frequent(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, counts = np.unique(keys, return_counts=True)
    top_indices = np.argsort(-counts)[:size]
    return unique_keys[top_indices], counts[top_indices]


def _count_top_ngrams(terms: Terms, size: int) -> tuple[pa.Table, pa.Table]:
    """Count the most frequent short words and bigrams of short words. `second` is null for unigrams."""
    is_short = (pc.binary_length(terms.distinct).to_numpy() <= MAX_HEAD_WORD_LENGTH)[
        terms.codes
    ]
    starts = terms.run_starts(2)
    lookup_words = terms.distinct.take
    starts = starts[is_short[starts] & is_short[starts + 1]]
    word_codes, word_counts = _most_frequent(terms.codes[is_short], size)
    bigram_codes, bigram_counts = _most_frequent(
        terms.codes[starts].astype(np.int64) << 32 | terms.codes[starts + 1], size
    )
    return (
        pa.table(
            [lookup_words(word_codes), pa.nulls(len(word_codes)), word_counts],
            schema=_COUNTS_SCHEMA,
        ),
        pa.table(
            [
                lookup_words(bigram_codes >> 32),
                lookup_words(bigram_codes & 0xFFFFFFFF),
                bigram_counts,
            ],
            schema=_COUNTS_SCHEMA,
        ),
    )


def _merge_top_counts(counts: Sequence[pa.Table], size: int) -> pa.Table:
    totals = (
        pa.concat_tables(counts)
        .group_by(["first", "second"], use_threads=False)
        .aggregate([("times", "sum")])
    )
    return totals.rename_columns({"times_sum": "times"}).take(
        np.argsort(-totals["times_sum"].to_numpy())[:size]
    )


def build_head_vocabulary(
    docs: DataFrame, size: int, num_buckets: int
) -> HeadVocabulary:
    """Build a vocabulary of up to `size` frequent words and `size` bigrams. Tasks retain at most `size` of each."""

    def count_partition(text_batches: Iterator[pa.Array]) -> Iterator[Sequence]:
        top_counts = [_COUNTS_SCHEMA.empty_table()] * 2
        for texts in text_batches:
            batch_counts = _count_top_ngrams(Terms.of(texts), size)
            top_counts = [
                _merge_top_counts(tables, size)
                for tables in zip(top_counts, batch_counts, strict=True)
            ]
        return (
            batch.columns
            for batch in pa.concat_tables(top_counts)
            .filter(pc.field("times") > 1)
            .to_batches()
        )

    partial_counts = summarize_texts(
        docs, count_partition, "first binary, second binary, times bigint"
    )
    totals = partial_counts.groupBy("first", "second").agg(
        F.sum("times").alias("times"), F.isnull("second").alias("is_word")
    )
    top_ngrams = top_n_per_group(
        totals, ["is_word"], [F.desc("times"), "first", "second"], size
    ).toArrow()
    entries = list(
        zip(
            top_ngrams["first"].to_pylist(),
            top_ngrams["second"].to_pylist(),
            strict=True,
        )
    )
    words = [word for word, second in entries if not second]
    bigrams = [entry for entry in entries if entry[1]]
    return HeadVocabulary(words, bigrams, num_buckets)
