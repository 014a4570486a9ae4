"""Tests for the CNN quality classifier: reference scores, finite-difference gradients and held-out accuracy."""

from __future__ import annotations

import numpy as np
import pytest

from careatlas.llm import quality_classifier as network
from careatlas.llm.quality_classifier import (
    Chunks,
    QualityModel,
    fit,
    train_quality_model,
)
from careatlas.llm.queries import document_quality_scores, train_corpus_quality_model
from tests.llm.corpus import (
    documents,
    fold,
    edge_case_documents,
    generate_text,
    read_rows,
    table,
    write_corpus,
)
from tests.support import evaluate

# Documents with odd IDs contain synthetic low-quality text.
EXAMPLES = [
    (
        doc_id,
        (
            generate_text(doc_id, 50).replace(" ", "### ")
            if doc_id % 2
            else generate_text(doc_id, 50)
        ),
    )
    for doc_id in range(40)
]
LABELS = [(doc_id, 1 - doc_id % 2) for doc_id in range(40)]


@pytest.fixture(scope="module")
def random_model():
    rng = np.random.default_rng(2)
    return QualityModel(
        *(
            rng.normal(0, 0.3, weights.shape)
            for weights in fit([], np.array([]), 1.0, 0)
        )
    )


def reference_score(model, text):
    last_start = max(len(text) - network.CHUNK_BYTES, 0)
    chunk_logits = []
    for start in [*range(0, last_start, network.CHUNK_STRIDE), last_start]:
        chunk = [*text[start:], *[network.PADDING_ID] * network.CHUNK_BYTES][
            : network.CHUNK_BYTES
        ]
        windows = [
            chunk[i : i + network.FILTER_BYTES]
            for i in range(len(chunk) - network.FILTER_BYTES + 1)
        ]
        pooled = np.max(
            [model.embedding[window].ravel() @ model.filters for window in windows],
            axis=0,
        )
        chunk_logits.append(
            np.tanh(pooled @ model.hidden + model.hidden_bias) @ model.output
        )
    return 1 / (1 + np.exp(-np.mean(chunk_logits) - model.output_bias[0]))


def test_scores_match_reference_implementation(random_model):
    texts = [
        generate_text(length, 2000, "de").encode()[:length]
        for length in (0, 1, 127, 128, 129, 240, 241, 9000)
    ]
    assert random_model.probabilities(texts) == pytest.approx(
        [reference_score(random_model, text) for text in texts]
    )


def test_gradient_matches_finite_differences(random_model):
    texts = [generate_text(seed, 99).encode()[:240] for seed in range(3)]
    labels = np.array([1, 0, 1])

    def compute_loss():
        scores = random_model.probabilities(texts)
        return -np.mean(np.log(np.where(labels, scores, 1 - scores)))

    for weights, gradient in zip(
        random_model, random_model.gradient(Chunks(texts).symbols(slice(None)), labels)
    ):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        baseline_loss = compute_loss()
        weights[index] += 1e-7
        assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
            gradient[index], rel=1e-3
        )


def test_held_out_recall_exceeds_threshold_for_each_class(spark, medium_data):
    true_labels = dict(read_rows(medium_data, "labels"))
    result_rows = document_quality_scores(spark, medium_data).collect()
    assert all(
        row.held_out == (fold(row.doc_id, 3) == 1)
        and row.predicted == (row.score >= 0.5)
        for row in result_rows
    )
    for label in (0, 1):
        correct = [
            row.predicted == label
            for row in result_rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean(correct) > 0.9


def test_training_ignores_held_out_and_invalid_labels_and_scoring_uses_full_text(
    spark, tmp_path
):
    flipped_labels = [
        (doc_id, 1 - label if fold(doc_id, 3) == 1 else label)
        for doc_id, label in LABELS
    ]
    invalid_labels = [(None, 1), (9001, None), (9002, 7)]
    baseline_model, noisy_model = (
        train_corpus_quality_model(
            spark, write_corpus(tmp_path / name, documents=rows, labels=labels)
        )
        for name, rows, labels in (
            ("a", EXAMPLES, LABELS),
            (
                "b",
                EXAMPLES * 2 + edge_case_documents(),
                flipped_labels + invalid_labels,
            ),
        )
    )
    assert all(map(np.array_equal, baseline_model, noisy_model))

    clean_text = generate_text(1, 1000)
    *empty_scores, clean_score, degraded_score = evaluate(
        spark,
        baseline_model.score("value"),
        [None, "", clean_text, clean_text + EXAMPLES[1][1] * 2000],
    )
    assert empty_scores[0] == empty_scores[1] and 0 <= empty_scores[0] <= 1
    assert degraded_score < 0.5 < clean_score


def test_training_sample_respects_document_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(network, "fit", lambda texts, labels, *_: (texts, labels))
    docs_df = documents(spark, EXAMPLES)
    labels_df = spark.createDataFrame(table("labels", LABELS))
    assert np.bincount(
        train_quality_model(docs_df, labels_df, documents_per_class=3)[1]
    ).tolist() == [3, 3]
    assert (
        0
        < sum(
            map(len, train_quality_model(docs_df, labels_df, bytes_per_class=1000)[0])
        )
        <= 2000
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1), (2, 1)], 0.75)])
def test_predicts_smoothed_prior_when_a_class_is_missing(spark, labels, score):
    model = train_quality_model(
        documents(spark, EXAMPLES), spark.createDataFrame(table("labels", labels))
    )
    assert model.probabilities([b"", b"any text"]) == pytest.approx([score, score])
