"""Vectorized tokenization of texts into terms for counting and search.

A term is a maximal run of ASCII letters, ASCII digits and non-ASCII characters. Only A to Z are lowercased.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from crashlens.llm.batches import flatten, lengths_to_offsets, build_binary_array

# Maps each byte to its case-folded value, or to zero if it is a delimiter.
_CASE_FOLD_TABLE = np.array(
    [
        bytes([b]).lower()[0] if b > 127 or bytes([b]).isalnum() else 0
        for b in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class Terms:
    """The terms of a batch of texts, flattened and dictionary-encoded."""

    distinct: pa.Array
    codes: np.ndarray  # Each term's index into `distinct`
    bounds: (
        np.ndarray
    )  # Index of each text's first term, followed by the total term count

    @classmethod
    def of(cls, texts: pa.Array) -> "Terms":
        data, text_offsets = flatten(texts)
        case_folded = _CASE_FOLD_TABLE[data]
        is_term_byte = case_folded != 0
        continues_term = np.zeros(len(data) + 1, bool)
        continues_term[1:-1] = is_term_byte[1:] & is_term_byte[:-1]
        continues_term[text_offsets] = False
        starts = np.flatnonzero(is_term_byte & ~continues_term[:-1])
        ends = np.flatnonzero(is_term_byte & ~continues_term[1:])
        encoded = build_binary_array(
            case_folded[is_term_byte], lengths_to_offsets(ends - starts + 1)
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, text_offsets),
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of terms in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each term."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def run_starts(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of `length` terms that lies within a single text."""
        return np.flatnonzero(
            np.arange(len(self.codes)) + length
            <= np.repeat(self.bounds[1:], self.lengths)
        )

    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return term frequencies as (text index, term code, count) arrays, sorted by text and then by term code."""
        pairs, counts = np.unique(self.owners() << 32 | self.codes, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, counts
