"""A text quality classifier: a small byte-level convolutional network implemented in NumPy.

Each text is split into overlapping chunks. The bytes of each chunk are embedded, convolved with learned filters and
max-pooled. A hidden layer encodes the pooled activations, and the mean encoding over all chunks is mapped to a
single probability.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careatlas.llm.columns import apply_text_kernel, encode_utf8
from careatlas.llm.sampling import sample_per_label
from careatlas.operators.rows import first_per_key

# Chunks overlap by more than the filter width, so every filter window is fully contained in some chunk.
CHUNK_BYTES, CHUNK_STRIDE = 128, 112
PADDING_ID = 256
EMBEDDING = 8
FILTER_BYTES = 6
FILTERS = 32
HIDDEN = 16

# Sized so that the filter activations of one batch fit in the CPU cache.
CHUNKS_PER_BATCH = 64

# Each training step samples this many texts per class, and this many random chunks per text.
TEXTS_PER_STEP, CHUNKS_PER_TEXT = 24, 4
LEARNING_RATE = 0.02


class Chunks:
    """Overlapping chunks of a batch of texts. Text ``t`` has ``counts[t]`` chunks, starting at index ``first[t]``.

    The last chunk is aligned to the end of its text, so only texts shorter than one chunk are padded.
    """

    def __init__(self, texts: list[bytes]) -> None:
        lengths = np.fromiter(map(len, texts), np.intp, len(texts))
        last_start = np.maximum(lengths - CHUNK_BYTES, 0)
        self.counts = 1 - (-last_start // CHUNK_STRIDE)
        self.first = np.cumsum(self.counts) - self.counts
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        offsets = (np.arange(len(self.owners)) - self.first[self.owners]) * CHUNK_STRIDE
        self._starts = (np.cumsum(lengths) - lengths)[self.owners] + np.minimum(
            offsets, last_start[self.owners]
        )
        self._lengths = lengths[self.owners]
        self._bytes = sliding_window_view(
            np.frombuffer(b"".join([*texts, bytes(CHUNK_BYTES)]), np.uint8), CHUNK_BYTES
        )

    def symbols(self, chunk_ids: np.ndarray | slice) -> np.ndarray:
        """Return one padded row of byte values for each selected chunk."""
        within_text = np.arange(CHUNK_BYTES) < self._lengths[chunk_ids, None]
        return np.where(
            within_text, self._bytes[self._starts[chunk_ids]], np.intp(PADDING_ID)
        )


class QualityModel(NamedTuple):
    """The weights of the network."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is of good quality. Long texts are not truncated.

        A null text is scored as an empty one, which is a single chunk of padding.
        """
        return apply_text_kernel(
            lambda texts: pa.array(self.probabilities(texts)), text, "double"
        )

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return the quality score of each UTF-8 encoded text."""
        chunks = Chunks(texts)
        # Fixed-shape batches keep floating-point rounding consistent, so a text's score does not depend on other texts.
        chunk_ids = np.arange(len(chunks.owners))
        batches = np.resize(
            chunk_ids, (math.ceil(len(chunk_ids) / CHUNKS_PER_BATCH), CHUNKS_PER_BATCH)
        )
        chunk_logits = np.empty(batches.shape)
        for batch, batch_logits in zip(batches, chunk_logits):
            pooled = (self._windows(chunks.symbols(batch)) @ self.filters).max(axis=0)
            batch_logits[:] = (self._describe(pooled) * self.output).sum(axis=1)
        logit_sums = np.bincount(
            chunks.owners, chunk_logits.ravel()[: len(chunk_ids)], len(texts)
        )
        return _sigmoid(logit_sums / chunks.counts + self.output_bias)

    def gradient(self, symbols: np.ndarray, labels: np.ndarray) -> QualityModel:
        """Compute the gradient of the mean cross-entropy loss. All texts must have the same number of chunks."""
        windows = self._windows(symbols)
        conv_out = windows @ self.filters
        max_indices = conv_out.argmax(axis=0)
        pooled = conv_out.max(axis=0)
        chunk_ids = np.arange(len(symbols))[:, None]
        hidden_out = self._describe(pooled)
        logits = (hidden_out @ self.output).reshape(len(labels), -1).mean(
            axis=1
        ) + self.output_bias

        errors = (_sigmoid(logits) - labels).astype(logits.dtype)
        grad_chunk_logits = np.repeat(errors, len(symbols) // len(labels)) / len(
            symbols
        )
        grad_hidden = grad_chunk_logits[:, None] * self.output * (1 - hidden_out**2)
        grad_pooled = grad_hidden @ self.hidden.T
        # Max-pooling propagates the gradient only to the bytes in each filter's highest-activation window.
        max_symbols = sliding_window_view(symbols, FILTER_BYTES, axis=1)[
            chunk_ids, max_indices
        ].ravel()
        grad_embedded = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING
        )
        return QualityModel(
            embedding=np.stack(
                [
                    np.bincount(max_symbols, column, PADDING_ID + 1)
                    for column in grad_embedded.T
                ],
                axis=1,
            ),
            filters=np.einsum(
                "cfw,cf->wf", windows[max_indices, chunk_ids], grad_pooled
            ),
            hidden=pooled.T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=grad_chunk_logits @ hidden_out,
            output_bias=grad_chunk_logits.sum(keepdims=True),
        )

    def _windows(self, symbols: np.ndarray) -> np.ndarray:
        """Return sliding windows of embedded bytes by position and chunk, as a view rather than a copy per position."""
        embedded = self.embedding.take(symbols, axis=0).reshape(len(symbols), -1)
        return sliding_window_view(embedded, FILTER_BYTES * EMBEDDING, axis=1)[
            :, ::EMBEDDING
        ].swapaxes(0, 1)

    def _describe(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled @ self.hidden + self.hidden_bias)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    documents_per_class: int = 2_000,
    bytes_per_class: int = 32 * 1024 * 1024,
    steps: int = 400,
) -> QualityModel:
    """Train the network on ``docs`` ``(doc_id, text)`` and ``labels`` ``(doc_id, quality)``: 1 is good, 0 is bad.

    Training uses a deterministic sample of full texts, capped per class by ``documents_per_class`` and
    ``bytes_per_class``. Only that sample is collected to the driver, and no other text is shuffled.

    Labels that are null, are neither 0 nor 1, or have no matching document are ignored. Examples are deduplicated
    by id and label, so an id with both labels counts once per class. If either class has no examples, every text
    is scored with the smoothed fraction of good labels, which is 0.5 if there are no labels.
    """
    valid_labels = labels.select(
        "doc_id", F.col("quality").cast("int").alias("label")
    ).filter("label IN (0, 1)")
    sample = sample_per_label(valid_labels, documents_per_class)
    examples = docs.select("doc_id", encode_utf8("text").alias("text")).join(
        F.broadcast(sample.ids), "doc_id"
    )
    eligible = examples.filter(F.length("text") <= bytes_per_class).withColumn(
        "turn", F.xxhash64("doc_id", "text")
    )
    cumulative_bytes = F.sum(F.length("text")).over(
        Window.partitionBy("label").orderBy("turn")
    )
    training_data = (
        first_per_key(eligible, ["doc_id", "label"], ["turn"])
        .withColumn("bytes", cumulative_bytes)
        .filter(F.col("bytes") <= bytes_per_class)
        .toArrow()
        .sort_by("turn")
    )
    prior_odds = (sample.counts.get(1, 0) + 1) / (sample.counts.get(0, 0) + 1)
    return fit(
        training_data["text"].to_pylist(),
        training_data["label"].to_numpy(),
        prior_odds,
        steps,
    )


def fit(
    texts: list[bytes], labels: np.ndarray, prior_odds: float, steps: int
) -> QualityModel:
    """Train with Adam on class-balanced batches, then correct the output bias for the true prior odds."""
    rng = np.random.default_rng(0)
    model = _init_model(rng)
    chunks = Chunks(texts)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    for step in range(steps if all(map(len, class_indices)) else 0):
        batch = np.concatenate(
            [rng.choice(indices, TEXTS_PER_STEP) for indices in class_indices]
        )
        text_ids = np.repeat(batch, CHUNKS_PER_TEXT)
        symbols = chunks.symbols(
            chunks.first[text_ids] + rng.integers(chunks.counts[text_ids])
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / steps)
            * math.sqrt(1 - 0.99 ** (step + 1))
            / (1 - 0.9 ** (step + 1))
        )
        for weights, grad, m, v in zip(
            model, model.gradient(symbols, labels[batch]), first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-6)
    return model._replace(output_bias=model.output_bias + math.log(prior_odds))


def _init_model(rng: np.random.Generator) -> QualityModel:
    def init_weights(rows: int, columns: int, std: float) -> np.ndarray:
        return rng.normal(0, std, (rows, columns)).astype(np.float32)

    return QualityModel(
        embedding=init_weights(PADDING_ID + 1, EMBEDDING, 0.1),
        filters=init_weights(FILTER_BYTES * EMBEDDING, FILTERS, 0.1),
        hidden=init_weights(FILTERS, HIDDEN, 0.1),
        hidden_bias=np.zeros(HIDDEN, np.float32),
        output=np.zeros(HIDDEN, np.float32),
        output_bias=np.zeros(1, np.float32),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
