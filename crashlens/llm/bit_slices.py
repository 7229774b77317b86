"""Bit-sliced Bloom filter signatures of documents, based on Goodwin et al., "BitFunnel" (2017).

Each document is represented by a Bloom filter of its terms. Documents with the same filter width form a block, which is
stored transposed: slice i is a bitmap of bit i of every document. ANDing a term's few slices then gives all documents
in the block that may contain the term. A term is inserted once for each frequency tier it reaches, so the slices also
give an upper bound on term frequency: they can overestimate it, but never underestimate it.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

from crashlens.llm.batches import to_bytes_list
from crashlens.llm.terms import Terms

# These constants define the storage format and give a false positive rate below 0.4%.
TIERS = np.array([1, 2, 3, 5, 9, 17, 33])
_BITS_PER_ENTRY = 12
_NUM_PROBES = 6
_HASH_MULTIPLIERS = np.random.PCG64(0).random_raw(
    (len(TIERS), _NUM_PROBES)
) | np.uint64(1)

_MIN_FILTER_WIDTH = 256
_DOCUMENTS_PER_BLOCK = 1024


def hash_terms(terms: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64)


def _probe_slice_indices(
    hashes: np.ndarray, tier: int, width: int
) -> Iterator[np.ndarray]:
    """Yield each term's slice index, one array per probe. The filter `width` must be a power of two."""
    return (
        (hashes * multiplier >> 65 - width.bit_length()).view(np.int64)
        for multiplier in _HASH_MULTIPLIERS[tier]
    )


@dataclass(frozen=True)
class Block:
    """Bit-sliced signatures of a group of documents with the same filter width."""

    lengths: np.ndarray  # number of terms in each document
    slices: np.ndarray  # one row per filter bit, packed eight documents per byte

    @classmethod
    def from_bytes(cls, lengths: np.ndarray, slices: bytes) -> "Block":
        return cls(
            lengths,
            np.frombuffer(slices, np.uint8).reshape(-1, (len(lengths) + 7) // 8),
        )

    def tiers_reached(self, hashes: np.ndarray) -> np.ndarray:
        """Return the number of frequency tiers matched per term and document, including false positives."""
        tier_counts = np.zeros((len(hashes), len(self.lengths)), np.uint8)
        term_indices = np.arange(len(hashes))
        doc_bitmaps = np.full((len(hashes), self.slices.shape[1]), 0xFF, np.uint8)
        for tier in range(len(TIERS)):
            for slice_indices in _probe_slice_indices(
                hashes[term_indices], tier, len(self.slices)
            ):
                doc_bitmaps &= self.slices[slice_indices]
            has_match = doc_bitmaps.any(axis=1)
            term_indices = term_indices[has_match]
            doc_bitmaps = doc_bitmaps[has_match]
            tier_counts[term_indices] += np.unpackbits(
                doc_bitmaps, axis=1, count=len(self.lengths)
            )
        return tier_counts

    def frequency_limits(self) -> np.ndarray:
        """Return the maximum possible term frequency, indexed by number of tiers reached and document."""
        return np.vstack([np.minimum(TIERS[:, None] - 1, self.lengths), self.lengths])


def build_signature_blocks(terms: Terms) -> Iterator[tuple[np.ndarray, Block]]:
    """Yield (document indices, block) pairs covering every document with at least one term."""
    doc_indices, term_codes, term_freqs = terms.frequencies()
    hashes = hash_terms(to_bytes_list(terms.distinct))[term_codes]
    tier_counts = np.searchsorted(TIERS, term_freqs, "right")
    entries_per_doc = np.bincount(doc_indices, tier_counts, len(terms.lengths))
    widths = 2 ** np.ceil(
        np.log2(np.maximum(_BITS_PER_ENTRY * entries_per_doc, _MIN_FILTER_WIDTH))
    ).astype(np.int64)
    for width in np.unique(widths).tolist():
        same_width_docs = np.flatnonzero((widths == width) & (entries_per_doc > 0))
        for start in range(0, len(same_width_docs), _DOCUMENTS_PER_BLOCK):
            block_docs = same_width_docs[start : start + _DOCUMENTS_PER_BLOCK]
            doc_to_column = np.full(len(widths), -1)
            doc_to_column[block_docs] = np.arange(len(block_docs))
            bits = np.zeros((width, len(block_docs)), bool)
            posting_indices = np.flatnonzero(doc_to_column[doc_indices] >= 0)
            for tier in range(len(TIERS)):
                posting_indices = posting_indices[tier_counts[posting_indices] > tier]
                column_indices = doc_to_column[doc_indices[posting_indices]]
                for slice_indices in _probe_slice_indices(
                    hashes[posting_indices], tier, width
                ):
                    bits[slice_indices, column_indices] = True
            yield block_docs, Block(
                terms.lengths[block_docs], np.packbits(bits, axis=1)
            )
