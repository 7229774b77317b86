"""Exact BM25 scores and upper bounds, in fixed-point arithmetic so that results do not depend on summation order."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens.llm.batches import (
    to_bytes_list,
    lengths_to_offsets,
    chunk_offsets_by_size,
)
from crashlens.llm.bit_slices import Block, hash_terms
from crashlens.llm.terms import Terms

# Limits the number of (query term, document) pairs held in memory at once.
_MAX_MATRIX_CELLS = 2**18


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring function for a corpus, given its number of non-empty `documents` and total number of `terms`."""

    documents: int
    terms: int
    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self) -> None:
        if self.k1_tenths < 1 or not 0 <= self.b_percent < 100:
            raise ValueError("k1 must be positive, and b from 0 to 99 percent")

    def weight(self, doc_freq: Column) -> Column:
        """Return the IDF weight, in thousandths, of a term with the given document frequency."""
        return F.floor(1000 * F.ln((2.0 * self.documents + 2) / (2 * doc_freq + 1)))

    def dampings(self, doc_lengths: np.ndarray) -> np.ndarray:
        """Return each document's length norm, in thousandths: the frequency at which a term scores half its weight."""
        scaled_lengths = (
            doc_lengths.astype(object) * (self.b_percent * self.documents) // self.terms
        )
        return self.k1_tenths * (100 - self.b_percent + scaled_lengths.astype(np.int64))

    @staticmethod
    def saturation(term_freqs: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return the term frequency saturation factor, in millionths. It is non-decreasing in term frequency."""
        return 10**9 * term_freqs // (1000 * term_freqs + length_norms)


class QueryBatch:
    """A batch of queries indexed from 0, each a non-empty list of (`term`, `weight`) pairs."""

    def __init__(self, queries: pa.ListArray, bm25: Bm25) -> None:
        terms, weights = queries.flatten().flatten()
        encoded_terms = terms.cast(pa.large_binary()).dictionary_encode()
        self._bm25 = bm25
        self._terms = encoded_terms.dictionary
        self._codes = encoded_terms.indices.to_numpy()
        self._hashes = hash_terms(to_bytes_list(self._terms))
        self._weights = weights.to_numpy()
        self._offsets = lengths_to_offsets(queries.value_lengths().to_numpy())

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def upper_bounds(self, block: Block) -> np.ndarray:
        """Return a score upper bound per query and document, using the maximum term frequencies the block allows."""
        saturation_by_tier = self._bm25.saturation(
            block.frequency_limits(), self._bm25.dampings(block.lengths)
        )
        query_indices = np.repeat(np.arange(len(self)), np.diff(self._offsets))
        bounds = np.zeros((len(self), len(block.lengths)), np.int64)
        chunk_size = _MAX_MATRIX_CELLS // len(block.lengths)
        for start in range(0, len(query_indices), chunk_size):
            chunk = slice(start, start + chunk_size)
            unique_codes, inverse_indices = np.unique(
                self._codes[chunk], return_inverse=True
            )
            max_saturation = np.take_along_axis(
                saturation_by_tier,
                block.tiers_reached(self._hashes[unique_codes]),
                axis=0,
            )
            chunk_queries, query_starts = np.unique(
                query_indices[chunk], return_index=True
            )
            bounds[chunk_queries] += np.add.reduceat(
                max_saturation[inverse_indices] * self._weights[chunk, None],
                query_starts,
            )
        return bounds

    def scores(
        self, terms: Terms, doc_indices: np.ndarray, query_indices: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Compute exact scores for (document index, query index) pairs, yielding each chunk's slice and scores."""
        posting_docs, term_codes, term_freqs = terms.frequencies()
        posting_keys = posting_docs << 32 | term_codes
        length_norms = self._bm25.dampings(terms.lengths)
        query_to_doc_codes = (
            pc.index_in(self._terms, terms.distinct)
            .fill_null(len(terms.distinct))
            .to_numpy()
        )
        query_lengths = np.diff(self._offsets)[query_indices]
        for start, end in chunk_offsets_by_size(
            lengths_to_offsets(query_lengths), _MAX_MATRIX_CELLS
        ):
            chunk = slice(start, end)
            pair_lengths = query_lengths[chunk]
            pair_starts = lengths_to_offsets(query_lengths[chunk])[:-1]
            query_term_indices = np.arange(pair_lengths.sum()) + np.repeat(
                self._offsets[query_indices[chunk]] - pair_starts, pair_lengths
            )
            repeated_docs = np.repeat(doc_indices[chunk], pair_lengths)
            lookup_keys = (
                repeated_docs << 32
                | query_to_doc_codes[self._codes[query_term_indices]]
            )
            positions = np.searchsorted(posting_keys, lookup_keys).clip(
                max=len(posting_keys) - 1
            )
            saturation = self._bm25.saturation(
                np.where(
                    posting_keys[positions] == lookup_keys, term_freqs[positions], 0
                ),
                length_norms[repeated_docs],
            )
            yield chunk, np.add.reduceat(
                saturation * self._weights[query_term_indices], pair_starts
            )
