"""Top-k inner product search over a stream of vectors, based on Li et al., "FEXIPRO" (2017).

Vectors arrive in descending order of norm, so a query terminates early once the product of the two norms falls below
its k-th best score. Until then, pairs are pruned using a partial inner product. Both vectors are rotated onto the
singular vectors of the data, which concentrates their energy in the leading components. The inner product is computed
over those components, and by the Cauchy-Schwarz inequality the rest adds at most the product of the two residual norms.
Only pairs whose upper bound reaches the k-th best score are scored exactly, using the original components.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Added to every upper bound, as a fraction of the product of the norms. Rounding errors are a thousand times smaller.
SCORE_TOLERANCE = 1e-9

_QUERY_BATCH_SIZE = 512
_MAX_VECTORS_PER_BATCH = 1024
_MAX_COMPONENTS_PER_BATCH = 2**20


def to_padded_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Convert the vectors to a zero-padded matrix with one row per vector."""
    components = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), dimensions), components.dtype)
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        components
    )
    return matrix


@dataclass(frozen=True)
class Rotation:
    """The data's right singular vectors as columns, by descending singular value, and the leading component count."""

    axes: np.ndarray
    leading: int

    @classmethod
    def of(cls, gram: np.ndarray, energy_fraction: float) -> "Rotation":
        axes, energies, _ = np.linalg.svd(gram, hermitian=True)
        return cls(
            axes,
            int(np.searchsorted(np.cumsum(energies), energy_fraction * energies.sum()))
            + 1,
        )

    def outlines(self, matrix: np.ndarray) -> np.ndarray:
        """Return a bound vector per row: its leading components, residual norm and a tolerance term.

        The inner product of two bound vectors is an upper bound on that of the original vectors.
        """
        rotated = matrix @ self.axes
        residual_norms, norms = (
            np.linalg.norm(part, axis=1)
            for part in (rotated[:, self.leading :], rotated)
        )
        return np.column_stack(
            [
                rotated[:, : self.leading],
                residual_norms,
                np.sqrt(SCORE_TOLERANCE) * norms,
            ]
        )


def _limit_duplicate_vectors(
    ids: np.ndarray, matrix: np.ndarray, max_ids: int
) -> tuple[np.ndarray, np.ndarray]:
    """Limit each run of identical vectors with ascending ids to its first `max_ids` distinct ids."""
    is_duplicate = (matrix[1:] == matrix[:-1]).all(axis=1) & (ids[1:] >= ids[:-1])
    id_changes = ids[1:] != ids[:-1]
    distinct_counts = np.concatenate([[0], np.cumsum(id_changes)])
    run_starts = np.maximum.accumulate(
        np.where(np.concatenate([[False], is_duplicate]), 0, distinct_counts)
    )
    keep_mask = distinct_counts - run_starts < max_ids
    return ids[keep_mask], matrix[keep_mask]


class TopKInnerProducts:
    """Tracks the top k vectors per query, excluding self-matches and scores below the query's threshold in `floors`."""

    def __init__(
        self,
        ids: np.ndarray,
        matrix: np.ndarray,
        min_scores: np.ndarray,
        rotation: Rotation,
        k: int,
    ) -> None:
        self.floors = min_scores.astype(np.float64)
        self.exact_products = 0
        self._ids = ids
        self._matrix = matrix
        self._rotation = rotation
        self._k = k
        self._outlines = rotation.outlines(matrix)
        self._lengths = np.linalg.norm(matrix, axis=1)
        self._best_ids = np.zeros((len(ids), k), np.int64)
        self._best_scores = np.zeros((len(ids), k), matrix.dtype)
        self._is_filled = np.zeros((len(ids), k), bool)
        self._seen = 0

    def offer(self, ids: np.ndarray, matrix: np.ndarray) -> None:
        """Process more vectors. The first batches are small so that the score thresholds rise early."""
        while len(ids):
            batch_size = min(self._seen + self._k + 1, _MAX_VECTORS_PER_BATCH, len(ids))
            self._compare(
                *_limit_duplicate_vectors(
                    ids[:batch_size], matrix[:batch_size], self._k + 1
                )
            )
            ids, matrix, self._seen = (
                ids[batch_size:],
                matrix[batch_size:],
                self._seen + batch_size,
            )

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, vector ids and scores of all top-k results."""
        slots = np.nonzero(self._is_filled)
        return self._ids[slots[0]], self._best_ids[slots], self._best_scores[slots]

    def _compare(self, ids: np.ndarray, matrix: np.ndarray) -> None:
        active = np.flatnonzero(
            self._lengths * np.linalg.norm(matrix, axis=1).max() * (1 + SCORE_TOLERANCE)
            >= self.floors
        )
        if not len(active):
            return
        bound_vectors = self._rotation.outlines(matrix).T
        for batch_start in range(0, len(active), _QUERY_BATCH_SIZE):
            query_batch = active[batch_start : batch_start + _QUERY_BATCH_SIZE]
            rows, cols = np.nonzero(
                self._outlines[query_batch] @ bound_vectors
                >= self.floors[query_batch, None]
            )
            chunk_size = _MAX_COMPONENTS_PER_BATCH // matrix.shape[1] + 1
            for start in range(0, len(rows), chunk_size):
                queries = query_batch[rows[start : start + chunk_size]]
                candidates = cols[start : start + chunk_size]
                scores = np.einsum(
                    "ij,ij->i", self._matrix[queries], matrix[candidates]
                )
                self.exact_products += len(scores)
                is_match = (scores >= self.floors[queries]) & (
                    ids[candidates] != self._ids[queries]
                )
                self._enter(
                    queries[is_match], ids[candidates][is_match], scores[is_match]
                )

    def _enter(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        updated_queries = np.unique(queries)
        rows, ranks = np.nonzero(self._is_filled[updated_queries])
        queries = np.concatenate([queries, updated_queries[rows]])
        ids = np.concatenate([ids, self._best_ids[updated_queries[rows], ranks]])
        scores = np.concatenate(
            [scores, self._best_scores[updated_queries[rows], ranks]]
        )

        order = np.lexsort((-scores, ids, queries))
        duplicates = 1 + np.flatnonzero(
            (np.diff(queries[order]) == 0) & (np.diff(ids[order]) == 0)
        )
        order = np.delete(order, duplicates)
        order = order[np.lexsort((-scores[order], queries[order]))]
        ranks = np.arange(len(order)) - np.searchsorted(queries[order], queries[order])
        order = order[ranks < self._k]
        ranks = ranks[ranks < self._k]

        slots = (queries[order], ranks)
        kth_best = order[ranks == self._k - 1]
        self._best_ids[slots], self._best_scores[slots], self._is_filled[slots] = (
            ids[order],
            scores[order],
            True,
        )
        self.floors[queries[kth_best]] = scores[kth_best]
