"""Tests for language identification: Viterbi decoding against brute force, and accuracy on held-out documents."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from careatlas.llm import viterbi
from careatlas.llm.language import train_language_model
from careatlas.llm.queries import document_languages
from careatlas.llm.sampling import sample_per_label
from careatlas.llm.viterbi import viterbi_decode
from careatlas.llm.words import script_table, split_words
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    fold,
    edge_case_documents,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support import evaluate, sorted_rows

TRAINING_ROWS = [
    (doc_id, generate_text(doc_id, 80, lang), lang)
    for doc_id, lang in zip(range(60), itertools.cycle(SYLLABLES))
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, TRAINING_ROWS))


def test_splits_words_at_script_boundaries():
    texts = ["naïve мир, x2y", "", "中文 हिन्दी"]
    words = split_words(texts, script_table(numbers=False))
    actual = [
        texts[text_index][start:end]
        for text_index, start, end in zip(words.owners, words.starts, words.ends)
    ]
    assert (
        actual
        == [words.distinct[code] for code in words.codes]
        == ["naïve", "мир", "x", "y", "中", "文", "हिन्दी"]
    )
    assert words.first.tolist() == [0, 4, 4, 7]


@pytest.mark.parametrize("penalty", [0.0, 1.0, 4.0])
@pytest.mark.parametrize("stretch_words", [1, 2, 2_048])
def test_viterbi_matches_brute_force_search(monkeypatch, penalty, stretch_words):
    monkeypatch.setattr(viterbi, "STRETCH_WORDS", stretch_words)
    rng = np.random.default_rng(1)
    offsets = np.cumsum([0, *rng.integers(0, 7, 40)])
    scores = rng.normal(0, 2, (30, 3))
    prior = rng.normal(0, 3, 3)
    codes = rng.integers(30, size=offsets[-1])
    scores[:5, 1] = -np.inf
    labels = viterbi_decode(scores, codes, offsets, prior, penalty)

    def score_path(path, word_codes):
        return (
            prior[path[0]]
            + scores[word_codes, list(path)].sum()
            - penalty * np.count_nonzero(np.diff(path))
        )

    for start, end in itertools.pairwise(offsets):
        if end > start:
            best_score = max(
                score_path(path, codes[start:end])
                for path in itertools.product(range(3), repeat=end - start)
            )
            assert score_path(labels[start:end], codes[start:end]) == pytest.approx(
                best_score
            )


@pytest.mark.parametrize("evidence", [0.0, 0.05, 3.0])
def test_chunked_decoding_matches_unchunked_regardless_of_score_scale(
    monkeypatch, evidence
):
    rng = np.random.default_rng(2)
    offsets = np.cumsum([0, 5000, 0, 64, 1, 1500])
    scores = rng.normal(0, evidence, (50, 4))
    prior = rng.normal(0, 1, 4)
    codes = rng.integers(50, size=6565)
    paths = []
    for chunk_size in (64, 5000):
        monkeypatch.setattr(viterbi, "STRETCH_WORDS", chunk_size)
        paths.append(viterbi_decode(scores, codes, offsets, prior, 12.0))
    assert np.array_equal(*paths)


def test_splits_mixed_language_text_into_spans_but_ignores_single_loanword(
    spark, model
):
    english = generate_text(100, 40)
    german = generate_text(101, 20, "de")
    russian = generate_text(102, 1, "ru")
    mixed_text = f"{english} {german} {russian}"
    mixed_result, loanword_result = evaluate(
        spark, model.identify("value"), [mixed_text, f"{english} schüpfkeit {english}"]
    )
    spans = [
        (span["lang"], mixed_text[span["start"] : span["end"]] + ".")
        for span in mixed_result["spans"]
    ]
    assert spans == [("en", english), ("de", german), ("ru", russian)]
    assert mixed_result["lang"] == "en" and 0.5 < mixed_result["score"] < 0.8
    assert len(loanword_result["spans"]) == 1 and loanword_result["score"] > 0.99


def test_only_texts_without_letters_are_undetermined(spark, model):
    *no_letter_results, unknown_script_result = evaluate(
        spark, model.identify("value"), [None, "", "12 -- ²", "́", "λόγος"]
    )
    assert no_letter_results == [{"lang": "und", "score": 0.0, "spans": []}] * 4
    assert unknown_script_result["lang"] in SYLLABLES


def test_held_out_accuracy_exceeds_threshold(spark, medium_data):
    true_labels = {row[0]: row[2] for row in read_rows(medium_data, "documents")}
    result_rows = document_languages(spark, medium_data).collect()
    assert all(
        row.held_out == (fold(row.doc_id, 5) == 0) and 0 <= row.score <= 1
        for row in result_rows
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in result_rows
                if row.held_out
            ]
        )
        > 0.97
    )


def test_held_out_labels_do_not_leak_and_edge_case_rows_are_preserved(spark, tmp_path):
    rows = [
        (doc_id, text, "xx" if fold(doc_id, 5) == 0 else lang)
        for doc_id, text, lang in TRAINING_ROWS
    ] + edge_case_documents()
    result_rows = document_languages(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    predicted = {row.doc_id: row.lang_pred for row in result_rows}
    assert len(result_rows) == len(rows)
    assert all(predicted[doc_id] == lang for doc_id, _, lang in TRAINING_ROWS)
    assert [predicted[doc_id] for doc_id in range(9000, 9004)] == [
        "und",
        "und",
        "und",
        "en",
    ]


def test_model_trained_without_labels_predicts_undetermined(spark):
    model = train_language_model(documents(spark, [(1, "text", None)]))
    assert evaluate(spark, model.identify("value")["lang"], ["text"]) == ["und"]


def test_sample_is_bounded_per_label_and_independent_of_partitioning(spark):
    labelled_df = spark.range(5000).selectExpr(
        "id AS doc_id", "if(id < 7, 'rare', 'common') AS label"
    )
    sample, repartitioned_sample = (
        sorted_rows(sample_per_label(df, 20).ids)
        for df in (labelled_df, labelled_df.repartition(3))
    )
    assert sample == repartitioned_sample
    assert [label for _, label in sample] == ["rare"] * 7 + ["common"] * 20
