"""MinHash signatures of word shingles, encoded as LSH band keys and odd sketches.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) is a bitmap in which each MinHash sample flips one bit. Shared samples
cancel in the XOR of two sketches, so its popcount measures only the samples that differ. The estimate gets more precise
as similarity increases, and the sketch takes an eighth of the space of the full signature.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from crashlens.llm.batches import to_bytes_list, lengths_to_offsets
from crashlens.llm.words import Words

SKETCH_FIELDS = "n_shingles bigint, set_digest binary, band_keys array<bigint>, odd_sketch array<bigint>"


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.view(np.int64).ravel())


@dataclass(frozen=True)
class MinHash:
    """Similarity settings and sketch computation for near-duplicate detection.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text's shingle set holds its distinct n-grams of
    `shingle_words` words; a shorter text is a single shingle, and a text without words has none. Two texts are near
    duplicates if the Jaccard similarity of their sets is at least `min_percent`. With the defaults, a pair exactly at
    the threshold shares no band with probability 1.3e-6 and fails the sketch test with probability `sketch_risk`. Both
    false negative rates drop quickly above the threshold.
    """

    min_percent: int = 75
    shingle_words: int = 5
    bands: int = 50
    samples_per_band: int = 5
    sketch_words: int = 16  # Sketch size in 64-bit words
    sketch_risk: float = 1e-6
    seed: int = 0

    @property
    def samples(self) -> int:
        return self.bands * self.samples_per_band

    @cached_property
    def max_sketch_distance(self) -> int:
        """The Hamming distance that a pair at the threshold exceeds with probability at most `sketch_risk`."""
        num_bits = 64 * self.sketch_words
        match_prob = self.min_percent / 100
        set_bit_fraction = np.arange(num_bits + 1) / num_bits

        def apply_bit_flip(probs: np.ndarray) -> np.ndarray:
            return np.roll(probs * set_bit_fraction, -1) + np.roll(
                probs * (1 - set_bit_fraction), 1
            )

        probs = (set_bit_fraction == 0).astype(float)
        for _ in range(self.samples):
            probs = match_prob * probs + (1 - match_prob) * apply_bit_flip(
                apply_bit_flip(probs)
            )
        return int(np.searchsorted(np.cumsum(probs), 1 - self.sketch_risk))

    def is_enough(self, overlap, left_size, right_size):
        """Check whether this overlap and these set sizes meet the Jaccard threshold. Accepts scalars, arrays or columns."""
        return (100 + self.min_percent) * overlap >= self.min_percent * (
            left_size + right_size
        )

    def _odd_factors(self, stream_id: int, count: int) -> np.ndarray:
        return np.random.PCG64([self.seed, stream_id]).random_raw(count) | np.uint64(1)

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes in one flat array, with per-text offsets."""
        words = Words.of(texts)
        normalized = [word.strip().lower() for word in to_bytes_list(words.distinct)]
        hashes = np.array(
            [xxhash.xxh3_64_intdigest(word) | 1 if word else 0 for word in normalized],
            np.uint64,
        )[words.codes]
        lengths = np.diff(lengths_to_offsets(hashes != 0)[words.bounds])
        # Zero-pad short texts to the length of one shingle.
        padding = np.where(lengths > 0, np.maximum(self.shingle_words - lengths, 0), 0)
        hashes = np.insert(
            hashes[hashes != 0], np.repeat(np.cumsum(lengths), padding), 0
        )
        counts = np.maximum(lengths + padding - self.shingle_words + 1, 0)
        offsets = lengths_to_offsets(counts)
        starts = np.arange(offsets[-1]) + np.repeat(
            (lengths_to_offsets(lengths + padding) - offsets)[:-1], counts
        )
        shingles = np.zeros(len(starts), np.uint64)
        for shift, multiplier in enumerate(self._odd_factors(0, self.shingle_words)):
            shingles = (
                shingles ^ (shingles >> 32) ^ hashes[shift:][starts]
            ) * multiplier
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = shingles[1:] != shingles[:-1]
        is_first[offsets[:-1][counts > 0]] = True
        return shingles[is_first], lengths_to_offsets(is_first)[offsets]

    def hashed_set_lists(self, texts: pa.Array) -> list[pa.Array]:
        shingles, offsets = self.hashed_sets(texts)
        return [
            pa.ListArray.from_arrays(offsets.astype(np.int32), shingles.view(np.int64))
        ]

    def _minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each text's MinHash signature: its minimum shingle hash under each permutation."""
        non_empty = np.flatnonzero(np.diff(offsets))
        signatures = np.zeros((len(offsets) - 1, self.samples), np.uint64)
        if len(non_empty):
            values = (shingles >> 32).astype(np.uint32) | 1
            starts = offsets[non_empty]
            permuted = np.empty_like(values)
            for i, multiplier in enumerate(
                self._odd_factors(1, self.samples).astype(np.uint32)
            ):
                signatures[non_empty, i] = np.minimum.reduceat(
                    np.multiply(values, multiplier, out=permuted), starts
                )
        return signatures

    def sketch(self, texts: pa.Array) -> Sequence:
        """Compute the `SKETCH_FIELDS` columns for a batch of texts."""
        shingles, offsets = self.hashed_sets(texts)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        samples = self._minima(shingles, offsets) * self._odd_factors(2, self.samples)
        band_keys = samples.reshape(len(texts), self.bands, self.samples_per_band).sum(
            axis=2
        )
        bit_indices = (samples >> 32) % (64 * self.sketch_words)
        odd_sketches = np.zeros((len(texts), self.sketch_words), np.uint64)
        word_indices = np.arange(len(texts))[:, None] * self.sketch_words + (
            bit_indices >> 6
        ).astype(np.int64)
        np.bitwise_xor.at(
            odd_sketches.reshape(-1),
            word_indices.ravel(),
            np.uint64(1) << (bit_indices.ravel() & 63),
        )
        return (
            np.diff(offsets),
            digests,
            _matrix_to_list_array(band_keys),
            _matrix_to_list_array(odd_sketches),
        )
