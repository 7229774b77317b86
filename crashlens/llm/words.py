"""Vectorized word splitting with dictionary encoding, so that Python processes each distinct word only once."""

import string
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crashlens.llm.batches import (
    to_bytes_list,
    flatten,
    decode_codes,
    build_binary_array,
)

# One- and two-byte UTF-8 characters whose lowercase form is alphabetic.
COMMON_LETTERS = "".join(
    chr(code_point) for code_point in range(0x800) if chr(code_point).lower().isalpha()
)

# Non-ASCII Unicode whitespace code points.
_UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_UNICODE_SPACE_CODES = [
    int.from_bytes(chr(code_point).encode()) for code_point in _UNICODE_SPACES
]
_IS_LETTER = np.isin(np.arange(0x800), list(map(ord, COMMON_LETTERS)))


def word_ends(data: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte offsets where ASCII whitespace follows any other character."""
    is_whitespace = (data == 32) | (data - np.uint8(9) < 5)
    return np.flatnonzero(is_whitespace[1:] & ~is_whitespace[:-1]) + 1


def _find_punctuation_after_letters(data: np.ndarray, marks: str) -> np.ndarray:
    is_punctuation = np.isin(np.arange(256), list(marks.encode("ascii")))
    offsets = np.flatnonzero(is_punctuation[data[1:]]) + 1
    lead_byte, last_byte = (
        data.take(offsets - lookback, mode="clip").astype(np.int16)
        for lookback in (2, 1)
    )
    code_points = np.select(
        [last_byte < 0x80, lead_byte >> 5 == 0b110],
        [last_byte, (lead_byte & 0x1F) << 6 | last_byte & 0x3F],
    )
    return offsets[_IS_LETTER[code_points]]


def token_barriers(data: np.ndarray, marks: str = string.punctuation) -> np.ndarray:
    """Return the UTF-8 byte offsets that are always token boundaries for common tokenizers.

    These are the `word_ends` not preceded by Unicode whitespace, plus the offsets between one of the `COMMON_LETTERS`
    and one of the ASCII `marks`. Also splitting at punctuation greatly reduces the number of distinct words.
    """
    ends = word_ends(data)
    multibyte_indices = np.flatnonzero(data[ends - 1] >= 128)
    trailing_bytes = sum(
        data.take(ends[multibyte_indices] - 1 - lookback, mode="clip").astype(np.int32)
        << 8 * lookback
        for lookback in range(3)
    )
    ends = np.delete(
        ends,
        multibyte_indices[
            np.isin(trailing_bytes, _UNICODE_SPACE_CODES)
            | np.isin(trailing_bytes & 0xFFFF, _UNICODE_SPACE_CODES)
        ],
    )
    return np.concatenate([ends, _find_punctuation_after_letters(data, marks)])


@dataclass(frozen=True)
class Words:
    """Texts as dictionary-encoded words, each including its leading whitespace. A text's last word may be blank."""

    distinct: pa.Array
    codes: np.ndarray  # Index of each word in `distinct`
    offsets: (
        np.ndarray
    )  # Start offset of each word in the concatenated texts, followed by the final end offset
    bounds: (
        np.ndarray
    )  # Index of each text's first word, followed by the total word count

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        find_boundaries: Callable[[np.ndarray], np.ndarray] = word_ends,
    ) -> "Words":
        data, text_offsets = flatten(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[find_boundaries(data)] = is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        encoded = build_binary_array(data, offsets).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            offsets,
            np.searchsorted(offsets, text_offsets),
        )

    def rewritten(self, replacements: pa.Array) -> pa.Array:
        """Return the texts with each distinct word replaced by the corresponding bytes in `replacements`."""
        return decode_codes(replacements, self.codes, self.bounds)


class WordCache:
    """Memoize a batch function per word, clearing the cache when it exceeds `max_bytes`.

    Backed by Arrow arrays, which hold several times as many words as a dict in the same memory.
    """

    def __init__(
        self,
        compute: Callable[[list[bytes]], Iterable],
        kind: pa.DataType,
        max_bytes: int = 2**27,
    ) -> None:
        self._compute = compute
        self._kind = kind
        self._max_bytes = max_bytes
        self._forget()

    def _forget(self) -> None:
        self._words, self._values = pa.array([], pa.large_binary()), pa.array(
            [], self._kind
        )

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the value for each word, computing any cache misses. `words` must be distinct."""
        if self._words.nbytes + self._values.nbytes > self._max_bytes:
            self._forget()
        # Look up the cached words in the input, so that the hash table is built on the smaller side.
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hit_indices = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hit_indices]] = hit_indices
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(self._words) + np.arange(len(miss_indices))
        new_words = words.take(miss_indices)
        self._values = pa.concat_arrays(
            [
                self._values,
                pa.array(list(self._compute(to_bytes_list(new_words))), self._kind),
            ]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        return self._values.take(cache_indices)
