"""Language identification that labels the spans of mixed-language text.

A word's script determines its candidate languages, which are then scored by character n-grams.
Viterbi decoding finds the best label sequence for the words of a text, with a penalty for each language switch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careatlas.llm.columns import decode_utf8, apply_text_kernel, slices, encode_utf8
from careatlas.llm.sampling import sample_per_label
from careatlas.llm.viterbi import viterbi_decode
from careatlas.llm.words import (
    SCRIPT_COUNT,
    Words,
    code_points,
    script_table,
    split_words,
)

UNDETERMINED = "und"
RESULT_SCHEMA = "struct<lang: string, score: double, spans: array<struct<lang: string, start: bigint, end: bigint>>>"

# Character n-grams of up to this length are hashed into buckets. Bucket 0 means "no n-gram at this position".
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS
UNSEEN_FREQUENCY = 1e-7

# A language is a candidate for a script if at least this fraction of its words use that script.
MIN_SCRIPT_SHARE = 0.02

# Cap on how much one word can lower a candidate's score, so that a single name never causes a language switch.
MAX_WORD_EVIDENCE = 5.0

# Batch size limit for decoding, measured as bytes of text times number of languages.
LATTICE_BYTES = 16 * 1024 * 1024


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors (``prior``), n-gram log frequencies (``ngrams``) and script masks (``written_in``)."""

    languages: list[str]
    prior: np.ndarray
    ngrams: np.ndarray
    written_in: np.ndarray
    scripts: np.ndarray

    def identify(self, text: Column | str, switch_penalty: float = 12.0) -> Column:
        """Return a struct of the text's dominant ``lang``, its ``score``, and the ``spans`` of all its languages.

        The dominant language covers the most letters, with ties broken alphabetically. The score, from 0 to 1,
        is its fraction of the letters times the probability that those letters are in that language. Span offsets
        are in code points, end exclusive. If no language uses a script, all languages are candidates for it.
        The result is ``und`` with score 0 and no spans if the text is null, empty or has no letters, or if the
        model has no languages. Long texts are not truncated.
        """
        kernel = partial(_identify_language_batch, model=self, penalty=switch_penalty)
        return apply_text_kernel(
            kernel, text, RESULT_SCHEMA, LATTICE_BYTES // max(4, len(self.languages))
        )


def train_language_model(
    docs: DataFrame, documents_per_language: int = 5_000
) -> LanguageModel:
    """Train a model on the full ``text`` of at most ``documents_per_language`` ids (``doc_id``) per ``lang``.

    N-grams are counted within each task, and only the aggregated counts are collected to the driver. Rows with a
    null id or language are ignored, a null text contributes no features, and duplicate rows are counted each time.
    Empty input produces a model with no languages.
    """
    labelled = docs.select(
        "doc_id", F.col("lang").alias("label"), encode_utf8("text").alias("text")
    )
    sample = sample_per_label(labelled, documents_per_language)
    examples = labelled.join(
        F.broadcast(sample.ids), ["doc_id", "label"], "left_semi"
    ).drop("doc_id")
    scripts = script_table(numbers=False)
    count_features = partial(_count_features, scripts=scripts)
    partial_counts = examples.mapInArrow(
        count_features, "label string, feature bigint, uses double"
    )
    totals = (
        partial_counts.groupBy("label", "feature")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )

    languages = list(sample.counts)
    counts = np.zeros((len(languages), BUCKETS + SCRIPT_COUNT), dtype=np.float32)
    language_ids = pc.index_in(
        totals["label"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[language_ids, totals["feature"].to_numpy()] = totals["uses"].to_numpy()
    counts[:, 0] = 0
    return LanguageModel(
        languages,
        prior=np.log(
            _normalize_counts(np.array(list(sample.counts.values()), dtype=np.float32))
        ),
        ngrams=np.log(_normalize_counts(counts[:, :BUCKETS]) + UNSEEN_FREQUENCY),
        written_in=_normalize_counts(counts[:, BUCKETS:]) >= MIN_SCRIPT_SHARE,
        scripts=scripts,
    )


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)


def _extract_features(
    words: list[str], scripts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the n-gram buckets by length and position, the word index at each position, and each word's script."""
    padded = [f" {word.lower()} " for word in words]
    lengths = np.fromiter(map(len, padded), np.intp, len(padded))
    codepoints = code_points("".join(padded))
    word_ids = np.repeat(np.arange(len(words)), lengths)
    buckets = np.zeros((MAX_NGRAM_LENGTH, len(codepoints)), dtype=np.int32)
    hashes = np.zeros(len(codepoints) + 1, dtype=np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ codepoints[offset:]) * np.uint32(0x9E3779B1)
        within_word = word_ids[offset:] == word_ids[: len(hashes)]
        buckets[offset, : len(hashes)] = (hashes >> (32 - BUCKET_BITS)) * within_word
    return (
        buckets,
        word_ids,
        scripts.take(codepoints[np.cumsum(lengths) - lengths + 1], mode="clip"),
    )


def _count_features(
    batches: Iterator[pa.RecordBatch], scripts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Count n-gram buckets and scripts per language. Script feature indices are offset by ``BUCKETS``."""
    totals = defaultdict(lambda: np.zeros(BUCKETS + SCRIPT_COUNT))
    for batch in batches:
        for label in batch["label"].unique().to_pylist():
            for texts in slices(batch["text"].filter(pc.equal(batch["label"], label))):
                words = split_words(decode_utf8(texts), scripts)
                counts = np.bincount(words.codes)
                buckets, word_ids, script_ids = _extract_features(
                    words.distinct, scripts
                )
                totals[label][:BUCKETS] += sum(
                    np.bincount(row, counts[word_ids], BUCKETS) for row in buckets
                )
                totals[label][BUCKETS:] += np.bincount(script_ids, counts, SCRIPT_COUNT)
    for label, counts in totals.items():
        features = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "label": pa.repeat(label, len(features)),
                "feature": features,
                "uses": counts[features],
            }
        )


def _score_words(words: list[str], model: LanguageModel) -> np.ndarray:
    """Score each word per language: 0 for the best match, and ``-inf`` for languages that its script rules out."""
    buckets, word_ids, script_ids = _extract_features(words, model.scripts)
    sums = [
        np.bincount(word_ids, sum(ngrams.take(row) for row in buckets), len(words))
        for ngrams in model.ngrams
    ]
    is_candidate = (model.written_in | ~model.written_in.any(axis=0)).T[script_ids]
    # Each character contributes once per n-gram length, so rescale to avoid overcounting the evidence.
    scores = np.where(is_candidate, np.stack(sums, axis=1) / MAX_NGRAM_LENGTH, -np.inf)
    scores -= scores.max(axis=1, keepdims=True)
    return np.where(is_candidate, np.maximum(scores, -MAX_WORD_EVIDENCE), -np.inf)


def _identify_language_batch(
    texts: list[bytes], model: LanguageModel, penalty: float
) -> pa.Array:
    decoded = [
        text if model.languages and any(map(str.isalpha, text)) else ""
        for text in decode_utf8(texts)
    ]
    words = split_words(decoded, model.scripts)
    labels = words.codes
    dominant = 0
    score = np.zeros(len(texts))
    if words.distinct:
        word_scores = _score_words(words.distinct, model)
        labels = viterbi_decode(
            word_scores, words.codes, words.first, model.prior, penalty
        )
        dominant, score = _dominant_language(words, labels, word_scores, model.prior)
    names = pa.array([*model.languages, UNDETERMINED])
    lang = names.take(
        np.where(np.diff(words.first) > 0, dominant, len(model.languages))
    )
    return pa.StructArray.from_arrays(
        [lang, pa.array(score), _language_spans(words, labels, names)],
        ["lang", "score", "spans"],
    )


def _dominant_language(
    words: Words, labels: np.ndarray, scores: np.ndarray, prior: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the language that covers the most letters in each text, and its score."""
    n_texts = len(words.first) - 1
    n_langs = len(prior)
    letter_counts = np.bincount(
        words.owners * n_langs + labels, words.ends - words.starts, n_texts * n_langs
    )
    fractions = _normalize_counts(letter_counts.reshape(n_texts, n_langs))
    dominant = fractions.argmax(axis=1)
    is_dominant = labels == dominant[words.owners]
    text_ids = words.owners[is_dominant]
    codes = words.codes[is_dominant]
    logits = prior + np.stack(
        [np.bincount(text_ids, column.take(codes), n_texts) for column in scores.T],
        axis=1,
    )
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return dominant, (fractions * odds)[np.arange(n_texts), dominant] / odds.sum(axis=1)


def _language_spans(words: Words, labels: np.ndarray, names: pa.Array) -> pa.Array:
    """Group each text's consecutive words with the same language into spans."""
    run_keys = words.owners * len(names) + labels
    boundaries = np.flatnonzero(np.diff(run_keys, prepend=-1, append=-1))
    first_words = boundaries[:-1]
    last_words = boundaries[1:] - 1
    fields = [
        names.take(labels[first_words]),
        pa.array(words.starts[first_words]),
        pa.array(words.ends[last_words]),
    ]
    spans = pa.StructArray.from_arrays(fields, ["lang", "start", "end"])
    return pa.ListArray.from_arrays(np.searchsorted(first_words, words.first), spans)
