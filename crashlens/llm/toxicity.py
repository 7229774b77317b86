"""Toxicity scoring with multiple-instance learning: a sentence-level model trained on document-level labels.

A sentence's evidence is the sum of the weights of its words and their stems, which a logistic function maps to the
probability that the sentence is toxic. A document is toxic if any sentence is, so its score is their noisy-OR:

    score = 1 - (1 - leak) * product of (1 - sentence probability)

The weights are fitted through this formula using only document labels. They are sparse and non-negative, and a sentence
with no evidence has probability 0. As a result, length neither inflates a clean document's score nor dilutes a toxic
sentence, and scores can be attributed to specific sentences. `leak` models toxicity that no known word explains.
"""

from collections import Counter
from collections.abc import Container, Iterable, Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.batches import (
    SLICE_BYTES,
    flatten,
    map_batches,
    map_texts,
    release_memory,
    chunk_offsets_by_size,
)
from crashlens.llm.columns import text_or_empty
from crashlens.llm.training import (
    DEFAULT_SAMPLE_LIMIT,
    Adam,
    SampleLimit,
    labelled_sample,
    sigmoid,
    drop_near_duplicates,
)
from crashlens.llm.words import WordCache, Words, word_ends

THRESHOLD = 0.7
SENTENCE_THRESHOLD = 0.3

_WORD_PATTERN = regex.compile(r"\w+")
_CJK_TERMINATORS = "。！？"
_CLOSING_PUNCTUATION = r"""(?:["')\]]|」|』|）)*"""
_SENTENCE_END = f"([.!?]|…|{'|'.join(_CJK_TERMINATORS)}){_CLOSING_PUNCTUATION}$"
_CJK_SENTENCE_END = regex.compile(
    f"(?:{'|'.join(_CJK_TERMINATORS)}){_CLOSING_PUNCTUATION}".encode()
)
_CJK_TERMINATOR_CODES = [
    int.from_bytes(terminator.encode()) for terminator in _CJK_TERMINATORS
]
_STEM_LENGTHS = range(4, 10)

_NEUTRAL_LOGIT = -3.0
_MIN_TOXIC_DOCUMENTS, _MIN_LIFT = 2, 4.0
_CHANCE_LOG_LIKELIHOOD = 6.5
_SPARSITY, _SHRINKAGE = 1.0, 1.0
_STEPS, _LEARNING_RATE = 200, 0.15


def _extract_word_features(word: bytes) -> list[str]:
    """Return each case-folded run of word characters, both in full and truncated to each stem length."""
    tokens = _WORD_PATTERN.findall(word.decode(errors="replace").casefold())
    return [f"{token}$" for token in tokens] + [
        token[:size] for token in tokens for size in _STEM_LENGTHS if size <= len(token)
    ]


def _find_token_ends(data: np.ndarray) -> np.ndarray:
    """Return word end offsets, including at CJK terminators, which end a sentence without trailing whitespace."""
    lead_offsets = np.flatnonzero(data[:-2] >= 0xE3)
    codes = sum(
        data[lead_offsets + i].astype(np.int32) << 8 * (2 - i) for i in range(3)
    )
    terminator_offsets = lead_offsets[np.isin(codes, _CJK_TERMINATOR_CODES)].tolist()
    cjk_ends = np.array(
        [
            _CJK_SENTENCE_END.match(data.data, offset).end()
            for offset in terminator_offsets
        ],
        np.int64,
    )
    return np.concatenate([word_ends(data), cjk_ends])


def _find_sentence_starts(words: Words) -> np.ndarray:
    """Return the indices of words that start a text or a line, or follow sentence-ending punctuation."""
    starts_line = pc.match_substring(words.distinct, "\n").to_numpy(
        zero_copy_only=False
    )
    ends_sentence = pc.match_substring_regex(words.distinct, _SENTENCE_END).to_numpy(
        zero_copy_only=False
    )
    starts_sentence = np.append(starts_line[words.codes], True)
    starts_sentence[1:] |= ends_sentence[words.codes]
    starts_sentence[words.bounds] = True
    return np.flatnonzero(starts_sentence[:-1])


def _find_segment_indices(
    segment_starts: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.searchsorted(segment_starts, positions, "right") - 1


def _compute_hazard(evidence: np.ndarray) -> np.ndarray:
    """Return each sentence's hazard, -log(1 - p). Hazards are additive under a noisy-OR."""
    return np.logaddexp(0, _NEUTRAL_LOGIT + evidence) - np.logaddexp(0, _NEUTRAL_LOGIT)


def _iter_word_batches(texts: pa.Array) -> Iterator[tuple[int, Words]]:
    for start, end in chunk_offsets_by_size(flatten(texts)[1], SLICE_BYTES // 4):
        yield start, Words.of(texts[start:end], _find_token_ends)
        release_memory()


def _count_features(
    texts: Iterable[pa.Scalar], among: Container[str] | None = None
) -> tuple[Counter[str], int]:
    """Return the feature counts and the total word count, counting each distinct word once per text."""
    doc_frequencies = Counter(
        word for text in texts for word in set(text.as_py().split())
    )
    feature_counts = Counter()
    for word, doc_count in doc_frequencies.items():
        for feature in _extract_word_features(word):
            if among is None or feature in among:
                feature_counts[feature] += doc_count
    return feature_counts, doc_frequencies.total()


def _select_candidate_features(texts: pa.Array, labels: np.ndarray) -> pa.Array:
    """Select features several times more frequent in toxic documents than in clean ones. Others would get no weight."""
    toxic_counts, num_toxic_words = _count_features(compress(texts, labels == 1))
    toxic_counts = {
        name: n for name, n in toxic_counts.items() if n >= _MIN_TOXIC_DOCUMENTS
    }
    clean_counts, num_clean_words = _count_features(
        compress(texts, labels == 0), among=toxic_counts
    )
    base_odds = num_toxic_words / max(num_clean_words, 1)
    # Copy to an Arrow array so the few selected strings do not pin the memory of all the discarded ones.
    return pa.array(
        sorted(
            name
            for name, n in toxic_counts.items()
            if n >= _MIN_LIFT * base_odds * clean_counts[name]
        ),
        pa.string(),
    )


def _find_feature_occurrences(
    texts: pa.Array, feature_names: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature and sentence index of each occurrence, and the text index of each matching sentence."""
    feature_index = {name: i for i, name in enumerate(feature_names)}

    def lookup_feature_ids(words: list[bytes]) -> Iterator[list[int]]:
        return (
            [
                feature_index[name]
                for name in _extract_word_features(word)
                if name in feature_index
            ]
            for word in words
        )

    feature_cache = WordCache(lookup_feature_ids, pa.list_(pa.int64()))
    feature_ids, sentence_ids, text_ids = ([np.zeros(0, np.int64)] for _ in range(3))
    for batch_start, words in _iter_word_batches(texts):
        word_features = feature_cache(words.distinct).take(words.codes)
        sentence_starts = _find_sentence_starts(words)
        matched_sentences, dense_ids = np.unique(
            _find_segment_indices(
                sentence_starts, word_features.value_parent_indices().to_numpy()
            ),
            return_inverse=True,
        )
        feature_ids.append(word_features.flatten().to_numpy())
        sentence_ids.append(dense_ids + sum(map(len, text_ids)))
        text_ids.append(
            batch_start
            + _find_segment_indices(words.bounds, sentence_starts[matched_sentences])
        )
    return (
        np.concatenate(feature_ids),
        np.concatenate(sentence_ids),
        np.concatenate(text_ids),
    )


def _compute_feature_confidence(
    feature_ids: np.ndarray,
    text_ids: np.ndarray,
    labels: np.ndarray,
    text_sizes: np.ndarray,
) -> np.ndarray:
    """Score each feature from 0 to 1 by how far its split between toxic and clean documents deviates from chance."""
    feature_ids, text_ids = np.divmod(
        np.unique(feature_ids * len(labels) + text_ids), max(len(labels), 1)
    )
    doc_frequencies = np.bincount(feature_ids)
    log_likelihood = 0.0
    for label in (0, 1):
        observed = np.bincount(feature_ids, labels[text_ids] == label)
        expected = (
            doc_frequencies
            * (text_sizes[labels == label].sum() + 1)
            / (text_sizes.sum() + 2)
        )
        log_likelihood += observed * np.log(np.maximum(observed, 1) / expected)
    return sigmoid(log_likelihood - _CHANCE_LOG_LIKELIHOOD)


class ToxicityModel:
    """A noisy-OR model with positive `weights` for words (suffixed with `$`) and stems, and a `leak` hazard."""

    def __init__(self, weights: dict[str, float], leak: float) -> None:
        self.weights, self.leak = weights, leak
        self._evidence = WordCache(self._weigh, pa.float64())

    def _weigh(self, words: list[bytes]) -> Iterator[float]:
        weights = self.weights
        return (
            sum(
                [
                    weights[name]
                    for name in _extract_word_features(word)
                    if name in weights
                ]
            )
            for word in words
        )

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray) -> "ToxicityModel":
        """Fit the model by maximizing the likelihood of the labels under the noisy-OR.

        A single toxic word is enough to explain a label, so the likelihood alone would underweight the others. A prior
        therefore shrinks the weights of high-confidence features towards 1 and all other weights towards 0.
        """
        texts, labels = drop_near_duplicates(texts, labels)
        release_memory()
        feature_names = _select_candidate_features(texts, labels).to_pylist()
        feature_ids, sentence_ids, text_ids = _find_feature_occurrences(
            texts, feature_names
        )
        confidence = _compute_feature_confidence(
            feature_ids, text_ids[sentence_ids], labels, np.diff(flatten(texts)[1])
        )
        weights = confidence / 2
        log_leak = np.array([-3.0])
        optimizer = Adam([weights, log_leak])
        for step in range(_STEPS):
            evidence = np.bincount(sentence_ids, weights[feature_ids], len(text_ids))
            leak = np.exp(log_leak)
            hazards = leak + np.bincount(
                text_ids, _compute_hazard(evidence), len(labels)
            )
            hazard_grad = np.where(
                labels == 1, np.exp(-hazards) / np.expm1(-hazards), 1.0
            )
            evidence_grad = hazard_grad[text_ids] * sigmoid(_NEUTRAL_LOGIT + evidence)
            prior_grad = _SPARSITY * (1 - confidence) + _SHRINKAGE * (
                weights - confidence
            )
            weight_grad = (
                np.bincount(
                    feature_ids, evidence_grad[sentence_ids], len(feature_names)
                )
                + prior_grad
            )
            optimizer.step(
                [weight_grad, leak * hazard_grad.sum()],
                _LEARNING_RATE * (1 - step / _STEPS),
            )
            np.maximum(weights, 0, out=weights)
        nonzero_weights = {
            name: weight
            for name, weight in zip(feature_names, weights.tolist(), strict=True)
            if weight
        }
        return cls(nonzero_weights, float(np.exp(log_leak[0])))

    def assess(
        self, texts: pa.Array, sentence_threshold: float = SENTENCE_THRESHOLD
    ) -> tuple[np.ndarray, list[list]]:
        """Return each UTF-8 text's score and the (start, end, probability) of its sentences that meet the threshold."""
        words = Words.of(texts, _find_token_ends)
        sentence_starts = _find_sentence_starts(words)
        word_evidence = self._evidence(words.distinct).to_numpy()[words.codes]
        nonzero_indices = np.flatnonzero(word_evidence)
        sentence_ids, dense_ids = np.unique(
            _find_segment_indices(sentence_starts, nonzero_indices), return_inverse=True
        )
        hazards = _compute_hazard(
            np.bincount(dense_ids, word_evidence[nonzero_indices])
        )
        text_ids = _find_segment_indices(words.bounds, sentence_starts[sentence_ids])
        scores = -np.expm1(-self.leak - np.bincount(text_ids, hazards, len(texts)))

        data, text_offsets = flatten(texts)
        sentence_offsets = np.append(words.offsets[sentence_starts], len(data))
        # Convert byte offsets to character offsets by subtracting UTF-8 continuation bytes.
        continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
        spans = [[] for _ in range(len(texts))]
        for text_id, sentence_id, probability in zip(
            text_ids, sentence_ids, -np.expm1(-hazards), strict=True
        ):
            if probability >= sentence_threshold:
                end = sentence_offsets[sentence_id + 1]
                byte_offsets = np.array(
                    [
                        text_offsets[text_id],
                        end
                        - len(
                            data[sentence_offsets[sentence_id] : end].tobytes().lstrip()
                        ),
                        end,
                    ]
                )
                text_start, start, end = (
                    byte_offsets - continuation_offsets.searchsorted(byte_offsets)
                ).tolist()
                spans[text_id].append(
                    (start - text_start, end - text_start, float(probability))
                )
        return scores, spans


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    sample_limit: SampleLimit = DEFAULT_SAMPLE_LIMIT,
) -> ToxicityModel:
    """Train on a sample, capped by `sample_limit`, of the documents that `labels` marks as toxic (1) or clean (0).

    If there are no labelled documents, the model flags nothing.
    """
    model = ToxicityModel.fit(*labelled_sample(docs, labels, label_col, sample_limit))
    release_memory()
    return model


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    sentence_threshold: float = SENTENCE_THRESHOLD,
) -> DataFrame:
    """Return `doc_id`, `score` and `offending_sentences` for each row, based only on its full text, without a shuffle.

    Sentence spans are zero-based, end-exclusive character offsets. A null or empty text scores only the leak.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    output_schema = "score double, offending_sentences array<struct<start: bigint, end: bigint, probability: double>>"
    return map_texts(
        docs,
        lambda texts: broadcast_model.value.assess(texts, sentence_threshold),
        output_schema,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns, without a shuffle."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    packed_df = docs.select(
        F.struct("*").alias("row"), text_or_empty().cast("binary").alias("text")
    )

    def filter_clean_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[pa.Array]]:
        for batch in batches:
            for start, end in chunk_offsets_by_size(
                flatten(batch["text"])[1], SLICE_BYTES
            ):
                scores, _ = broadcast_model.value.assess(batch["text"][start:end])
                yield [batch["row"][start:end].filter(scores < threshold)]

    return map_batches(
        packed_df, filter_clean_rows, packed_df.select("row").schema
    ).select("row.*")
