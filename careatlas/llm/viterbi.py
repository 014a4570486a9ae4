"""Batched Viterbi decoding of word labels, with a constant penalty for each label switch.

Texts are split into chunks that are processed in lockstep, one word per step, so the steps per pass are bounded by
the chunk size. Each chunk starts from a guessed state and is recomputed if the previous chunk ends in a different
one. Paths quickly become independent of their initial state (Maleki, Musuvathi and Mytkowicz, 2014), so two passes
are almost always enough. The result is identical to decoding each text sequentially.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

STRETCH_WORDS = 2_048


def viterbi_decode(
    scores: np.ndarray,
    word_ids: np.ndarray,
    first: np.ndarray,
    prior: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Return the Viterbi path of every text: a label for each word ``w``, with emission scores ``scores[word_ids[w]]``.

    Text ``t`` spans the words ``first[t]:first[t + 1]``, and ``prior`` is added to the scores of its first word.
    """
    chunk_counts = -(-np.diff(first) // STRETCH_WORDS)
    text_ids = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    chunk_ids = np.arange(len(text_ids))
    index_in_text = chunk_ids - (np.cumsum(chunk_counts) - chunk_counts)[text_ids]
    starts = first[text_ids] + index_in_text * STRETCH_WORDS
    lattice = _Lattice(
        scores,
        word_ids,
        starts,
        np.minimum(first[text_ids + 1] - starts, STRETCH_WORDS),
        penalty,
    )

    successor_ids = chunk_ids[index_in_text > 0]
    _run_until_converged(
        lattice.advance,
        np.tile(prior.astype(np.float64)[:, None], len(chunk_ids)),
        successor_ids,
        successor_ids - 1,
    )
    _run_until_converged(
        lattice.trace_back,
        np.full((1, len(chunk_ids)), lattice.end_of_text),
        successor_ids - 1,
        successor_ids,
    )
    return lattice.labels


class _Lattice:
    """Viterbi backpointers: each word's best label, and the next word's labels best reached by switching from it."""

    def __init__(
        self,
        scores: np.ndarray,
        word_ids: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        penalty: float,
    ) -> None:
        self._scores = scores
        self._codes = word_ids
        self._starts = starts
        self._lengths = lengths
        self._penalty = penalty
        # End of text is a sentinel label that is always reached from the best-scoring label.
        self.end_of_text = scores.shape[1]
        self._switched = np.ones((len(word_ids), self.end_of_text + 1), dtype=bool)
        self._leader = np.empty(
            len(word_ids), dtype=np.min_scalar_type(self.end_of_text)
        )
        self.labels = np.empty(len(word_ids), dtype=np.intp)

    def advance(self, chunk_ids: np.ndarray, path_scores: np.ndarray) -> np.ndarray:
        """Run the forward pass from ``path_scores`` and return each chunk's final scores relative to its best label."""
        order, starts, active_counts = self._longest_first(chunk_ids)
        path_scores = path_scores.take(order, axis=1)
        for step, count in enumerate(active_counts):
            active_scores = path_scores[:, :count]
            positions = starts[:count] + step
            active_scores += self._scores.take(self._codes[positions], axis=0).T
            active_scores -= active_scores.max(axis=0)
            self._leader[positions], self._switched[positions, :-1] = (
                active_scores.argmax(axis=0),
                (active_scores < -self._penalty).T,
            )
            np.maximum(active_scores, -self._penalty, out=active_scores)
        return path_scores[:, np.argsort(order)]

    def trace_back(self, chunk_ids: np.ndarray, next_labels: np.ndarray) -> np.ndarray:
        """Label each chunk by backtracking from the label that follows it, and return the label of its first word."""
        order, starts, active_counts = self._longest_first(chunk_ids)
        labels = next_labels.take(order, axis=1)
        for step, count in reversed(list(enumerate(active_counts))):
            active_labels = labels[0, :count]
            positions = starts[:count] + step
            np.copyto(
                active_labels,
                self._leader[positions],
                where=self._switched[positions, active_labels],
            )
            self.labels[positions] = active_labels
        return labels[:, np.argsort(order)]

    def _longest_first(
        self, chunk_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[int]]:
        """Sort chunks by descending length, so that the active chunks always form a prefix.

        Return the sort order, the start offsets in that order, and the number of active chunks at each step.
        """
        lengths = self._lengths[chunk_ids]
        order = np.argsort(-lengths)
        return (
            order,
            self._starts[chunk_ids[order]],
            (len(lengths) - np.cumsum(np.bincount(lengths)))[:-1].tolist(),
        )


def _run_until_converged(
    run_pass: Callable[[np.ndarray, np.ndarray], np.ndarray],
    input_states: np.ndarray,
    targets: np.ndarray,
    sources: np.ndarray,
) -> None:
    """Repeat ``run_pass`` until each target chunk's input state equals the output state of its source chunk.

    ``input_states`` has one column per chunk and is updated in place.
    """
    output_states = run_pass(np.arange(input_states.shape[1]), input_states)
    has_rerun = False
    while (
        is_stale := (input_states[:, targets] != output_states[:, sources]).any(axis=0)
    ).any():
        if has_rerun:
            # If convergence is slow, defer a chunk while its source is stale to avoid recomputing it on every change.
            is_stale &= ~np.isin(sources, targets[is_stale])
        input_states[:, targets[is_stale]] = output_states[:, sources[is_stale]]
        output_states[:, targets[is_stale]] = run_pass(
            targets[is_stale], input_states[:, targets[is_stale]]
        )
        has_rerun = True
