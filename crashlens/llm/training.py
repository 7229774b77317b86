"""Shared classifier training utilities: size-limited sampling of labelled documents and an optimizer."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.batches import flatten, chunk_offsets_by_size
from crashlens.llm.columns import text_or_empty
from crashlens.llm.minhash import MinHash
from crashlens.plans.ranking import deduplicate_by_key
from crashlens.plans.scratch import materialize, scratch_scope

_SHINGLES_COMPARED = 16


@dataclass(frozen=True)
class SampleLimit:
    """Size limits for a training sample, independent of corpus size. Scoring always covers the full corpus."""

    rows_per_label: int = 4000
    text_bytes: int = 20 * 2**20


DEFAULT_SAMPLE_LIMIT = SampleLimit()


def fold_id(folds: int) -> Column:
    """Assign each `doc_id` to a fold using the CRC-32 of its decimal string, modulo `folds`."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


@scratch_scope()
def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, bound: SampleLimit
) -> tuple[pa.Array, np.ndarray]:
    """Sample untruncated texts and their 0/1 labels by `doc_id` hash, alternating between classes up to `bound`.

    Null ids and labels are dropped. Duplicate ids keep their maximum label and their first text in sort order.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label).cast("int").alias("label")
    ).where("label IN (0, 1)")
    max_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    matched_labels = materialize(
        max_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    negative, positive = (
        matched_labels.where(F.col("label") == value)
        .orderBy(*sort_keys)
        .limit(bound.rows_per_label)
        for value in (0, 1)
    )
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    candidates = materialize(
        deduplicate_by_key(
            texts.join(F.broadcast(negative.union(positive)), "doc_id"),
            ["doc_id"],
            ["text"],
        )
    )

    size_rows = sorted(
        candidates.select(*sort_keys, "label", F.length("text")).collect()
    )
    row_pairs = zip_longest(
        *([row for row in size_rows if row.label == value] for value in (0, 1))
    )
    remaining_bytes = bound.text_bytes
    selected_ids = []
    for _, doc_id, _, size in (row for pair in row_pairs for row in pair if row):
        if size <= remaining_bytes:
            remaining_bytes -= size
            selected_ids.append(doc_id)
    selected_ids_df = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(selected_ids, pa.int64())})
    )
    sample = (
        candidates.join(F.broadcast(selected_ids_df), "doc_id", "left_semi")
        .toArrow()
        .sort_by("doc_id")
    )
    return sample["text"].combine_chunks(), sample["label"].to_numpy()


def drop_near_duplicates(
    texts: pa.Array, labels: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Drop texts that mostly overlap earlier texts with the same label, since they add no training signal.

    Overlap is estimated from each text's smallest shingle hashes (a bottom-k sketch), an unbiased sample of its shingles.
    """
    seen_by_label = (set(), set())
    is_new = np.zeros(len(labels), bool)
    for start, end in chunk_offsets_by_size(flatten(texts)[1], 2**20):
        shingles, offsets = MinHash().hashed_sets(texts[start:end])
        for index, text_shingles in enumerate(np.split(shingles, offsets[1:-1]), start):
            sketch = set(text_shingles[:_SHINGLES_COMPARED].tolist())
            is_new[index] = 2 * len(sketch & seen_by_label[labels[index]]) <= len(
                sketch
            )
            seen_by_label[labels[index]].update(sketch)
    return texts.filter(is_new), labels[is_new]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the parameters in place."""

    def __init__(self, parameters: Sequence[np.ndarray]) -> None:
        self._states = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        for (param, first_moment, second_moment), gradient in zip(
            self._states, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= (
                learning_rate
                * (first_moment / (1 - 0.9**self._steps))
                / (np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-8)
            )
