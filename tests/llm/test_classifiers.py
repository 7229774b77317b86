import math
import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from crashlens.llm import quality, queries, toxicity
from crashlens.llm.training import SampleLimit, labelled_sample, drop_near_duplicates
from crashlens.sources.inputs import table_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    generate_prose,
    read_stored_rows,
    with_clashing_columns,
)
from tests.rows import table, values

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, "twice"),
    (20, "twice"),
    (None, "long text. " * 500_000),
]
# Made-up insults.
TOXIC_WORDS = ("grobnitz", "flurgle", "snarfwit")


def encode_texts(texts):
    return pa.array([text.encode() for text in texts])


def make_random_network():
    rng = np.random.default_rng(1)
    shapes = (
        param.shape for param in quality.QualityNetwork.untrained(rng).parameters()
    )
    return quality.QualityNetwork(
        *(0.3 * rng.standard_normal(shape) for shape in shapes)
    )


@pytest.fixture(scope="module")
def insult_model():
    rng = Random(1)

    def generate_text(is_toxic):
        words = generate_prose(rng, 12).split()
        for _ in range(is_toxic * rng.randint(1, 2)):
            words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
        return " ".join(words)

    labels = np.arange(400) % 4 // 3
    return toxicity.ToxicityModel.fit(encode_texts(map(generate_text, labels)), labels)


@pytest.mark.parametrize(
    ("query", "label", "folds", "held_out_fold", "threshold"),
    [
        (queries.quality_scores, "quality", 5, 0, 0.3),
        (queries.toxicity_scores, "toxic", 3, 1, 0.7),
    ],
)
def test_classifies_held_out_documents_accurately_for_both_labels(
    spark, medium_dir, query, label, folds, held_out_fold, threshold
):
    rows = values(query(spark, medium_dir), "doc_id", "held_out", "score", "predicted")
    assert [row[:1] for row in rows] == sorted(
        read_stored_rows(medium_dir, "documents", "doc_id")
    )
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % folds == held_out_fold)
        assert 0 <= score <= 1
        assert predicted == (score >= threshold)
    true_labels = dict(read_stored_rows(medium_dir, "labels", "doc_id", label))
    correct_by_label = [
        [row[3] == value for row in rows if row[1] and true_labels.get(row[0]) == value]
        for value in (0, 1)
    ]
    assert min(map(np.mean, correct_by_label)) >= 0.8
    assert np.mean(correct_by_label[0] + correct_by_label[1]) >= 0.95


@pytest.mark.parametrize(
    ("query", "folds", "held_out_fold"),
    [(queries.quality_scores, 5, 0), (queries.toxicity_scores, 3, 1)],
)
def test_held_out_labels_do_not_affect_scores(
    spark, tmp_path, query, folds, held_out_fold
):
    rng, scores = Random(4), []
    docs_df = documents(
        spark,
        [
            (n, generate_prose(rng, 3) + f" {TOXIC_WORDS[0]}" * (n % 2))
            for n in range(60)
        ],
    ).coalesce(1)
    for flipped in (False, True):
        labels = [
            n % 2 ^ (flipped and zlib.crc32(str(n).encode()) % folds == held_out_fold)
            for n in range(60)
        ]
        data_dir = str(tmp_path / str(flipped))
        docs_df.write.parquet(table_path(data_dir, "documents"))
        labels_df = table(
            spark, LABELS_SCHEMA, [(n, label, label) for n, label in enumerate(labels)]
        )
        labels_df.write.parquet(table_path(data_dir, "labels"))
        scores.append(values(query(spark, data_dir), "doc_id", "score"))
    assert scores[0] == scores[1]


def test_sample_respects_limits_includes_both_labels_and_ignores_partitioning(spark):
    docs_df = spark.range(200).selectExpr(
        "id AS doc_id", "format_string('text %5d', id) AS text"
    )
    label_rows = [(n, int(n >= 4), None) for n in range(150)] + [
        (None, 0, 0),
        (150, None, 0),
        (999, 0, 0),
        (0, 0, 0),
    ]
    labels_df = table(spark, LABELS_SCHEMA, label_rows)
    limit = SampleLimit(rows_per_label=20, text_bytes=125)
    texts, labels = labelled_sample(docs_df.union(docs_df), labels_df, "quality", limit)
    assert labels.tolist() == [0] * 4 + [1] * 8
    assert (
        labelled_sample(docs_df.repartition(3), labels_df, "quality", limit)[0] == texts
    )


def test_drops_near_duplicates_with_same_label():
    rng = Random(3)
    text = generate_prose(rng, 30)
    other_text = generate_prose(rng, 30)
    texts, labels = drop_near_duplicates(
        encode_texts([text, f"{text} More.", other_text, text, ""]),
        np.array([1, 1, 1, 0, 0]),
    )
    assert (texts, labels.tolist()) == (
        encode_texts([text, other_text, text, ""]),
        [1, 1, 0, 0],
    )


def test_network_gradients_match_finite_differences():
    network = make_random_network()
    rng = np.random.default_rng(2)
    chunks = rng.integers(0, 257, (6, quality.CHUNK_BYTES))
    labels = np.array([1, 0, 1])

    def compute_loss():
        logits = network.logits(chunks).reshape(3, 2).mean(axis=1)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for param, gradient in zip(
        network.parameters(), network.gradients(chunks, labels), strict=True
    ):
        perturbation = 1e-7 * rng.standard_normal(param.shape)
        base_loss = compute_loss()
        param += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_quality_scores_match_reference_forward_pass():
    network = make_random_network()
    chunk_size = quality.CHUNK_BYTES

    def reference_logit(chunk):
        windows = (
            np.concatenate([network.embedding[byte] for byte in chunk[i : i + 4]])
            for i in range(chunk_size - 3)
        )
        max_pooled = np.max([window @ network.filters for window in windows], axis=0)
        hidden = np.tanh(
            (max_pooled + network.filter_bias) @ network.dense + network.dense_bias
        )
        return hidden @ network.output + network.output_bias[0]

    def reference_score(text):
        padded = [*text.encode(), *[256] * (chunk_size - len(text.encode()))]
        starts = [
            *range(0, len(padded) - chunk_size, quality.CHUNK_STRIDE),
            len(padded) - chunk_size,
        ]
        return 1 / (
            1
            + math.exp(
                -np.mean(
                    [
                        reference_logit(padded[start : start + chunk_size])
                        for start in starts
                    ]
                )
            )
        )

    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        *(generate_prose(Random(n), n) for n in range(1, 12)),
    ]
    assert network.score(encode_texts(texts)) == pytest.approx(
        [reference_score(text) for text in texts]
    )


def test_score_depends_on_entire_text_but_not_on_other_texts_in_batch():
    network = make_random_network()
    base_text = "a" * 1000
    scores = network.score(
        encode_texts(
            [
                base_text,
                *(base_text[:i] + "XYZW" + base_text[i + 4 :] for i in range(997)),
            ]
        )
    )
    assert np.abs(scores[1:] - scores[0]).min() > 1e-9
    assert network.score(encode_texts(["zzz", "ab", "zzz"]))[1] == pytest.approx(
        network.score(encode_texts(["ab"]))[0]
    )


def test_score_quality_handles_edge_case_rows(spark):
    network = make_random_network()
    scored_rows = values(
        quality.score_quality(
            with_clashing_columns(documents(spark, EDGE_CASE_ROWS)), network
        )
    )
    assert [doc_id for doc_id, _ in scored_rows] == [
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert all(0 < score < 1 for _, score in scored_rows)
    assert scored_rows[0][1] == pytest.approx(scored_rows[1][1])
    assert quality.score_quality(documents(spark, []), network).isEmpty()


@pytest.mark.parametrize("labels", [[], [0, 0], [1, 1]])
def test_models_fit_empty_or_single_class_training_data(labels):
    texts = pa.array([b"some words", b""][: len(labels)], pa.binary())
    labels = np.array(labels, int)
    score = quality.QualityNetwork.fit(texts, labels, steps=100).score(
        encode_texts(["some words"])
    )[0]
    assert round(score, 1) == (labels[0] if len(labels) else 0.5)
    assert (
        0
        <= toxicity.ToxicityModel.fit(texts, labels).assess(encode_texts([""]))[0][0]
        <= 1
    )


def test_model_trained_on_document_labels_locates_toxic_sentences(insult_model):
    rng = Random(2)
    toxic_sentences = ['Dé gö "Grobnitz!"', "you snarfwit flurgle"]
    text = f"{generate_prose(rng, 3000)} {toxic_sentences[0]} {generate_prose(rng, 5)}\n  {toxic_sentences[1]}\nba ke."
    (clean_score, toxic_score), (clean_spans, toxic_spans) = insult_model.assess(
        encode_texts([generate_prose(rng, 3000), text])
    )
    assert clean_score < 0.3 and toxic_score > 0.9
    assert not clean_spans
    assert [text[start:end] for start, end, _ in toxic_spans] == toxic_sentences


def test_toxicity_score_is_noisy_or_of_sentence_probabilities():
    model = toxicity.ToxicityModel({"grobnitz$": 3.0, "flur": 2.0}, leak=0.01)
    (score,), (spans,) = model.assess(
        encode_texts(["A grobnitz. Fine. Two flurgles, grobnitz!"]), 0
    )
    # Sentence odds are the neutral odds times exp(evidence), rescaled so that a neutral sentence has probability 0.
    non_toxic_probs = [
        (1 + math.exp(-3)) / (1 + math.exp(evidence - 3)) for evidence in (3, 2 + 3)
    ]
    assert [1 - probability for *_, probability in spans] == pytest.approx(
        non_toxic_probs
    )
    assert score == pytest.approx(1 - math.exp(-0.01) * math.prod(non_toxic_probs))


def test_only_toxic_rows_are_dropped_and_edge_case_rows_score_low(spark, insult_model):
    docs_df = with_clashing_columns(
        documents(spark, [*EDGE_CASE_ROWS, (20, "a flurgle"), (None, "snarfwit")])
    )
    filtered_df = toxicity.drop_toxic(docs_df, insult_model)
    assert values(filtered_df, "doc_id", "text") == EDGE_CASE_ROWS
    assert_clashing_columns_preserved(filtered_df)
    assert values(
        toxicity.score_toxicity(docs_df, insult_model).where("score > 0.1"), "doc_id"
    ) == [20, None]
    assert values(toxicity.score_toxicity(documents(spark, []), insult_model)) == []


def test_full_width_punctuation_ends_sentences_without_whitespace(spark):
    # Synthetic Chinese sentences, one of which contains an insult.
    text = "你好。「笨蛋！」今天很好？再见。"
    model = toxicity.ToxicityModel({"笨蛋$": 9.0}, 0.0)
    scored_df = toxicity.score_toxicity(
        documents(spark, [(1, text), (2, "。"), (3, "")]), model
    )
    (span,), *other_doc_spans = (
        row.offending_sentences for row in scored_df.orderBy("doc_id").collect()
    )
    assert text[span.start : span.end] == "「笨蛋！」"
    assert other_doc_spans == [[], []]
