"""A byte-level convolutional network, implemented in NumPy, that scores document quality.

A text's UTF-8 bytes are split into overlapping chunks, with the last one aligned to the end of the text. Each chunk
passes through a byte embedding, a 1D convolution and max pooling. A small dense layer maps the pooled features to the
chunk's logit, and the mean logit over all chunks gives the document's probability. Pooling per chunk lets the network
detect features that are absent from a passage, such as variety, as well as those that are present.
"""

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from crashlens.llm.batches import flatten, map_texts, lengths_to_offsets
from crashlens.llm.training import (
    DEFAULT_SAMPLE_LIMIT,
    Adam,
    SampleLimit,
    labelled_sample,
    sigmoid,
)

CHUNK_BYTES = 128
CHUNK_STRIDE = 120

_PADDING_SYMBOL = 256  # pads texts that are shorter than one chunk
_EMBEDDING = 8
_FILTER_BYTES = 4
_FILTERS = 32
_HIDDEN = 16
_CHUNK_BATCH_SIZE = 64
_TEXTS_PER_STEP, _CHUNKS_PER_TEXT = 48, 2
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 1e-4


def _build_chunks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return one fixed-length row of byte symbols per start offset, padded past the end of its text."""
    positions = starts[:, None] + np.arange(CHUNK_BYTES)
    symbols = data.take(positions, mode="clip") if len(data) else positions
    return np.where(positions < ends[:, None], symbols, np.int64(_PADDING_SYMBOL))


@dataclass(frozen=True)
class QualityNetwork:
    """The network's learned parameters. They take only a few kilobytes, so they are serialized with each task."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "QualityNetwork":
        def init_weights(fan_in: int, fan_out: int) -> np.ndarray:
            return rng.standard_normal((fan_in, fan_out), np.float32) * fan_in**-0.5

        return cls(
            rng.standard_normal((_PADDING_SYMBOL + 1, _EMBEDDING), np.float32),
            init_weights(_FILTER_BYTES * _EMBEDDING, _FILTERS),
            np.full(
                _FILTERS, -2, np.float32
            ),  # roughly cancels the initial max-pooled activation
            init_weights(_FILTERS, _HIDDEN),
            np.zeros(_HIDDEN, np.float32),
            np.zeros(_HIDDEN, np.float32),
            np.zeros(1, np.float32),
        )

    def parameters(self) -> list[np.ndarray]:
        return [getattr(self, field.name) for field in fields(self)]

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution output, with shape (positions, chunks, filters)."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::_EMBEDDING
        ].swapaxes(0, 1)
        return (windows.reshape(-1, len(self.filters)) @ self.filters).reshape(
            -1, len(chunks), _FILTERS
        )

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh((pooled + self.filter_bias) @ self.dense + self.dense_bias)
        return hidden, hidden @ self.output + self.output_bias

    def logits(self, chunks: np.ndarray) -> np.ndarray:
        return self._head(self._responses(chunks).max(axis=0))[1]

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean log loss. Each text must have the same number of consecutive chunks."""
        responses = self._responses(chunks)
        max_positions = responses.argmax(axis=0)
        pooled = responses.max(axis=0)
        hidden, logits = self._head(pooled)
        errors = sigmoid(logits.reshape(len(labels), -1).mean(axis=1)) - labels
        grad_logits = np.repeat(
            errors / len(chunks), len(chunks) // len(labels)
        ).astype(logits.dtype)
        grad_hidden = np.outer(grad_logits, self.output) * (1 - hidden**2)
        grad_pooled = grad_hidden @ self.dense.T
        # Max pooling propagates the gradient only to the bytes in each filter's argmax window.
        max_windows = chunks[
            np.arange(len(chunks))[:, None, None],
            max_positions[:, :, None] + np.arange(_FILTER_BYTES),
        ]
        grad_filters = np.einsum(
            "cfw,cf->wf",
            self.embedding[max_windows].reshape(*max_positions.shape, -1),
            grad_pooled,
        )
        grad_windows = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING
        )
        grad_embedding = np.stack(
            [
                np.bincount(max_windows.ravel(), grad, _PADDING_SYMBOL + 1)
                for grad in grad_windows.T
            ],
            axis=1,
        )
        return [
            grad_embedding,
            grad_filters,
            grad_pooled.sum(axis=0),
            (pooled + self.filter_bias).T @ grad_hidden,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(keepdims=True),
        ]

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each UTF-8 text's probability of being high quality. An empty text is one chunk of padding."""
        data, offsets = flatten(texts)
        max_starts = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
        chunk_counts = -(-max_starts // CHUNK_STRIDE) + 1
        text_indices = np.repeat(np.arange(len(texts)), chunk_counts)
        relative_starts = (
            np.arange(len(text_indices))
            - lengths_to_offsets(chunk_counts)[text_indices]
        ) * CHUNK_STRIDE
        starts = offsets[text_indices] + np.minimum(
            relative_starts, max_starts[text_indices]
        )
        ends = offsets[text_indices + 1]
        batches = (
            slice(start, start + _CHUNK_BATCH_SIZE)
            for start in range(0, len(text_indices), _CHUNK_BATCH_SIZE)
        )
        logits = np.concatenate(
            [
                self.logits(_build_chunks(data, starts[batch], ends[batch]))
                for batch in batches
            ]
        )
        return sigmoid(np.bincount(text_indices, logits) / chunk_counts)

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, steps: int = 600, seed: int = 0
    ) -> "QualityNetwork":
        """Train with class-balanced sampling. Each step estimates a text's mean logit from chunks at random offsets."""
        rng = np.random.default_rng(seed)
        network = cls.untrained(rng)
        if not len(labels):
            return network
        data, offsets = flatten(texts)
        max_starts = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
        sample_weights = 1 / np.bincount(labels)[labels]
        optimizer = Adam(network.parameters())
        for step, batch_indices in enumerate(
            rng.choice(
                len(labels),
                (steps, _TEXTS_PER_STEP),
                p=sample_weights / sample_weights.sum(),
            )
        ):
            text_indices = np.repeat(batch_indices, _CHUNKS_PER_TEXT)
            chunks = _build_chunks(
                data,
                offsets[text_indices] + rng.integers(max_starts[text_indices] + 1),
                offsets[text_indices + 1],
            )
            grads_and_params = zip(
                network.gradients(chunks, labels[batch_indices]),
                network.parameters(),
                strict=True,
            )
            regularized_grads = [
                grad + _WEIGHT_DECAY * param for grad, param in grads_and_params
            ]
            optimizer.step(regularized_grads, _LEARNING_RATE * (1 - step / steps))
        return network


def train_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_limit: SampleLimit = DEFAULT_SAMPLE_LIMIT,
    seed: int = 0,
) -> QualityNetwork:
    """Train on documents labelled good (1) or bad (0), up to `sample_limit`. Without any, every text scores 0.5."""
    return QualityNetwork.fit(
        *labelled_sample(docs, labels, label_col, sample_limit), seed=seed
    )


def score_quality(docs: DataFrame, network: QualityNetwork) -> DataFrame:
    """Return each row's `doc_id` and the `score` of its full text, without a shuffle. Null text is scored as empty."""
    return map_texts(docs, lambda texts: [network.score(texts)], "score double")
