"""Approximate search for passages within a small word-level edit distance of any indexed item.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a window of words: each step emits
the current word, and a random bit derived from the step and the word decides whether to advance. Two walks that
diverge at an edit tend to resynchronize, so a small edit distance maps to a small Hamming distance. Sampling a few
positions of the embedding gives a locality-sensitive hash (LSH) key that similar windows are likely to share.
Repetitions are added until the target recall is reached, and every collision is verified by exact edit distance.

Walks rarely resynchronize after a whole clause is deleted or inserted. Each item is therefore indexed by overlapping
windows of at most half its length, so that some avoid the gap, and recall is calibrated for both gaps and
single-word edits.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from careatlas.llm.words import Words, split_words

# Ratio between consecutive window sizes. Bucketing lets items of similar length share one pass over the text.
WINDOW_GROWTH_FACTOR = 1.2
MAX_WINDOW_SIZE = 64

SAMPLED_POSITIONS = 4

# Number of perturbed items per edit scenario used to estimate recall. Each has the maximum allowed edits.
RECALL_TRIALS = 400

# Recall trials truncate items to this many window lengths, since extra windows only add chances to collide.
WINDOWS_PER_TRIAL = 3

# An edit operation is (words removed, words inserted). An edit scenario is (maximum number of contiguous runs of
# edits, operations that a run may use).
DELETE, INSERT, REPLACE = EDITS = (1, 0), (0, 1), (1, 1)
EDIT_SCENARIOS = [
    (math.inf, EDITS),
    *((runs, [edit]) for runs in (1, 2, 3, math.inf) for edit in (DELETE, INSERT)),
]

# Number of walks (windows x repetitions) per vectorized batch.
WALKS_PER_BATCH = 1 << 16

# Symbol for out-of-vocabulary words, i.e. those that appear in no item.
UNKNOWN = 1

# Odd base of the polynomial hash over symbol sequences.
HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Match(NamedTuple):
    """Best match for an ``item`` in one text: code point offsets (end exclusive) and word-level edit distance."""

    item: int
    start: int
    end: int
    edits: int


class Walks(NamedTuple):
    """Random walk parameters, indexed by (repetition, step): hash multipliers for the advance bit and a sample mask."""

    multipliers: np.ndarray
    sampled: np.ndarray

    @classmethod
    def draw(
        cls, repetitions: int, window_size: int, rng: np.random.Generator
    ) -> Walks:
        """Generate walks with two steps per word, the average needed, and sample one position from each stratum."""
        sampled = np.zeros((repetitions, 2 * window_size), dtype=bool)
        sample_points = np.arange(SAMPLED_POSITIONS) + rng.random(
            (repetitions, SAMPLED_POSITIONS)
        )
        np.put_along_axis(
            sampled,
            (sample_points * 2 * window_size / SAMPLED_POSITIONS).astype(np.intp),
            True,
            axis=1,
        )
        return cls(
            rng.integers(1 << 32, size=sampled.shape, dtype=np.uint32) | 1, sampled
        )

    def keys(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Compute LSH keys, indexed by (repetition, window). Embeddings are zero-padded past the window end."""
        positions = np.tile(starts, (len(self.sampled), 1))
        keys = (
            np.zeros(positions.shape, dtype=np.uint64)
            + np.arange(1, len(positions) + 1, dtype=np.uint64)[:, None]
        )
        for multipliers, sampled in zip(self.multipliers.T, self.sampled.T):
            emitted = symbols.take(positions, mode="clip")
            keys[sampled] = keys[sampled] * HASH_FACTOR + emitted[sampled] * (
                positions[sampled] < ends
            )
            positions += (emitted * multipliers[:, None]) >> 31
        return keys


class WindowTable:
    """LSH table for item windows of one size. ``sources`` holds each window's (item, offset, allowed edits).

    An edit breaks at most two word bigrams, so a text window that shares too few bigrams with the items cannot match
    and need not be embedded. This prefilter prunes most windows with no false negatives.
    ``trials`` holds the (item passage, allowed edits) pairs used to estimate recall.
    """

    def __init__(
        self,
        windows: np.ndarray,
        sources: np.ndarray,
        trials: list[tuple[list[int], int]],
        target_recall: float,
    ) -> None:
        self.size = windows.shape[1]
        self.items, self.offsets, allowed_edits = sources.T
        self._least_pairs = self.size - 1 - 2 * allowed_edits.max()
        self._pair_shift = 32 - min(24, windows.size.bit_length() + 5)
        self._has_pair = np.zeros(1 << 32 - self._pair_shift, dtype=bool)
        self._has_pair[_pair_hashes(windows) >> self._pair_shift] = True

        self.walks = self._walks_for(target_recall, trials)
        keys = self._keys_of_rows(self.walks, windows).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._windows = (order % len(windows)).astype(np.int32)

    def collisions(
        self, symbols: np.ndarray, pair_hashes: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (text window starts, item window ids) for windows that share an LSH key.

        Identical windows have identical keys, so text windows are deduplicated before embedding.
        """
        starts, ends = self._possible_windows(pair_hashes, text_offsets)
        content_hashes = _content_hashes(symbols, starts, ends)
        order = np.argsort(content_hashes)
        starts, ends = starts[order], ends[order]
        _, unique_indices, unique_counts = np.unique(
            content_hashes[order], return_index=True, return_counts=True
        )
        for batch in _parts(len(unique_indices), self.walks):
            keys = self.walks.keys(
                symbols, starts[unique_indices[batch]], ends[unique_indices[batch]]
            )
            bucket_starts = np.searchsorted(self._keys, keys)
            is_hit = self._keys.take(bucket_starts, mode="clip") == keys
            bucket_sizes = (
                np.searchsorted(self._keys, keys[is_hit], side="right")
                - bucket_starts[is_hit]
            )
            entries = _concat_ranges(bucket_starts[is_hit], bucket_sizes)
            packed_hits = (
                np.repeat(is_hit.nonzero()[1], bucket_sizes) * len(self.items)
                + self._windows[entries]
            )
            query_indices, window_ids = np.divmod(
                np.unique(packed_hits), len(self.items)
            )
            repeats = unique_counts[batch][query_indices]
            yield starts[
                _concat_ranges(unique_indices[batch][query_indices], repeats)
            ], np.repeat(window_ids, repeats)

    def _possible_windows(
        self, pair_hashes: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of the windows that pass the bigram prefilter.

        A window starts at every word and is clipped to the end of its text.
        """
        cum_hits = np.pad(
            self._has_pair.take(pair_hashes >> self._pair_shift), (1, self.size)
        ).cumsum(dtype=np.int32)
        num_words = text_offsets[-1]
        starts = np.flatnonzero(
            cum_hits[self.size - 1 :][:num_words] - cum_hits[:num_words]
            >= self._least_pairs
        )
        ends = np.minimum(
            starts + self.size,
            text_offsets[np.searchsorted(text_offsets, starts, side="right")],
        )
        is_candidate = cum_hits[ends - 1] - cum_hits[starts] >= self._least_pairs
        return starts[is_candidate], ends[is_candidate]

    def _keys_of_rows(self, walks: Walks, windows: np.ndarray) -> np.ndarray:
        starts = np.arange(len(windows)) * self.size
        batches = _parts(len(starts), walks)
        return np.hstack(
            [
                walks.keys(windows.ravel(), starts[batch], starts[batch] + self.size)
                for batch in batches
            ]
        )

    def _walks_for(
        self, target_recall: float, trials: list[tuple[list[int], int]]
    ) -> Walks:
        """Add repetitions until enough perturbed passages collide with their originals in every edit scenario.

        The miss count must be one standard deviation below what ``target_recall`` allows, so that sampling noise
        does not stop the calibration early.
        """
        rng = np.random.default_rng(self.size)
        variants = [
            _apply_random_edits(*trial, *scenario, rng)
            for scenario in EDIT_SCENARIOS
            for trial in trials
        ]
        symbols = np.array(
            [symbol for variant in variants for symbol in variant], dtype=np.uint32
        )
        variant_offsets = np.cumsum([0, *map(len, variants)])
        starts, ends = self._possible_windows(_pair_hashes(symbols), variant_offsets)
        variant_ids = np.searchsorted(variant_offsets, starts, side="right") - 1

        trial_windows = [
            [seq[i : i + self.size] for i in _window_offsets(len(seq), self.size)]
            for seq, _ in trials
        ]
        max_windows = max(map(len, trial_windows))
        originals = np.array(
            [[row[i % len(row)] for row in trial_windows] for i in range(max_windows)],
            dtype=np.uint32,
        )

        expected_misses = (1 - target_recall) * len(trials)
        max_misses = max(
            0, expected_misses - math.sqrt(expected_misses * target_recall)
        )
        missed = np.ones(len(variants), dtype=bool)
        walk_batches = []
        while missed.reshape(len(EDIT_SCENARIOS), -1).sum(axis=1).max() > max_misses:
            walk_batches.append(
                walks := Walks.draw(2 + len(walk_batches), self.size, rng)
            )
            keys = walks.keys(symbols, starts, ends)
            for windows in originals:
                collided = (
                    keys
                    == self._keys_of_rows(walks, windows)[:, variant_ids % len(trials)]
                )
                missed[variant_ids[collided.any(axis=0)]] = False
            unmatched = missed[variant_ids]
            starts = starts[unmatched]
            ends = ends[unmatched]
            variant_ids = variant_ids[unmatched]
        return Walks(*map(np.vstack, zip(*walk_batches)))


class ItemIndex:
    """Index for finding passages whose edit distance to an item is at most ``max_edit_share`` of its word count.

    Words are runs of letters or digits and are compared case-insensitively. Punctuation and whitespace are ignored.
    """

    def __init__(
        self,
        items: list[str],
        scripts: np.ndarray,
        max_edit_share: float,
        target_recall: float,
        min_words: int,
    ) -> None:
        self._scripts = scripts
        self._max_edit_share = max_edit_share
        words = split_words(items, scripts)
        vocabulary = sorted({word.casefold() for word in words.distinct})
        vocab_symbols = (
            np.random.default_rng(0).choice(
                (1 << 32) - 2, len(vocabulary), replace=False
            )
            + UNKNOWN
            + 1
        )
        self._symbol_of = dict(zip(vocabulary, vocab_symbols.tolist()))
        self._symbols = self._to_symbols(words.distinct)[words.codes]
        self._first = words.first

        sources_by_size = defaultdict(list)
        for item, length in enumerate(np.diff(words.first).tolist()):
            if length >= min_words:
                window_size, offsets, allowed_edits = _plan_windows(
                    length, self._allowed(length)
                )
                sources_by_size[window_size] += [
                    (item, offset, allowed_edits) for offset in offsets
                ]
        self.tables = []
        for window_size, sources in sources_by_size.items():
            sources = np.array(sources)
            starts = self._first[sources[:, 0]] + sources[:, 1]
            windows = self._symbols[starts[:, None] + np.arange(window_size)]
            self.tables.append(
                WindowTable(
                    windows,
                    sources,
                    self._trials(sources[:, 0], window_size),
                    target_recall,
                )
            )

    def search(self, texts: list[str]) -> list[list[Match]]:
        """For each text, return the best match for every item found in it, in item order."""
        words = split_words(texts, self._scripts)
        symbols = self._to_symbols(words.distinct)[words.codes]
        matches = [[] for _ in texts]
        for (text_idx, item), approx_starts in sorted(
            self._candidates(symbols, words).items()
        ):
            pattern = self._symbols[self._first[item] : self._first[item + 1]].tolist()
            regions = _candidate_regions(
                approx_starts,
                len(pattern),
                words.first[text_idx],
                words.first[text_idx + 1],
            )
            edits, end, low = min(
                (edits, low + end_offset, low)
                for low, high in regions
                for edits, end_offset in [
                    find_best_match_end(pattern, symbols[low:high].tolist())
                ]
            )
            if edits <= self._allowed(len(pattern)):
                start = (
                    end
                    - find_best_match_end(
                        pattern[::-1], symbols[low:end].tolist()[::-1]
                    )[1]
                )
                matches[text_idx].append(
                    Match(
                        item, int(words.starts[start]), int(words.ends[end - 1]), edits
                    )
                )
        return matches

    def _candidates(
        self, symbols: np.ndarray, words: Words
    ) -> dict[tuple[int, int], set[int]]:
        """Map each colliding (text, item) pair to the approximate word offsets where the item would start."""
        pair_hashes = _pair_hashes(symbols)
        candidates = defaultdict(set)
        for table in self.tables:
            for starts, window_ids in table.collisions(
                symbols, pair_hashes, words.first
            ):
                hits = (
                    words.owners[starts],
                    table.items[window_ids],
                    starts - table.offsets[window_ids],
                )
                for text_idx, item, approx_start in zip(
                    *(column.tolist() for column in hits)
                ):
                    candidates[text_idx, item].add(approx_start)
        return candidates

    def _trials(
        self, items: np.ndarray, window_size: int
    ) -> list[tuple[list[int], int]]:
        sampled_items = np.random.default_rng(window_size).choice(
            np.unique(items), RECALL_TRIALS
        )
        max_length = WINDOWS_PER_TRIAL * window_size
        passages = (
            self._symbols[self._first[item] : self._first[item + 1]][:max_length]
            for item in sampled_items
        )
        return [(passage.tolist(), self._allowed(len(passage))) for passage in passages]

    def _to_symbols(self, words: list[str]) -> np.ndarray:
        return np.array(
            [self._symbol_of.get(word.casefold(), UNKNOWN) for word in words],
            dtype=np.uint32,
        )

    def _allowed(self, length: int) -> int:
        return math.floor(length * self._max_edit_share + 1e-9)


def find_best_match_end(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``, and the earliest such end offset.

    Uses the bit-parallel algorithm of Myers (1999), which stores a column of the distance matrix as two bit vectors.
    """
    match_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        match_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, start=1):
        match_mask = match_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        horiz_pos = horiz_pos << 1 & full_mask
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero
        if distance < best[0]:
            best = distance, end
    return best


def _plan_windows(length: int, allowed_edits: int) -> tuple[int, list[int], int]:
    """Return the window size and offsets that cover an item, and the maximum edits in its least-edited window.

    A single edit cannot create a multi-word gap, so items that allow at most one edit are not split in half.
    """
    num_segments = max(math.ceil(length / MAX_WINDOW_SIZE), min(allowed_edits, 2))
    size = 1
    while (
        next_size := math.ceil(size * WINDOW_GROWTH_FACTOR)
    ) <= length // num_segments:
        size = next_size
    return size, _window_offsets(length, size), allowed_edits // (length // size)


def _window_offsets(length: int, size: int) -> list[int]:
    """Return the start offsets of half-overlapping windows, with the final window ending at the last word."""
    return sorted(
        {
            *range(0, length - size, size),
            *range(size // 2, length - size, size),
            length - size,
        }
    )


def _apply_random_edits(
    symbols: list[int],
    num_edits: int,
    num_runs: float,
    edit_ops: Sequence[tuple[int, int]],
    rng: np.random.Generator,
) -> list[int]:
    """Return a copy of ``symbols`` with ``num_edits`` random edits applied.

    The edits form at most ``num_runs`` contiguous runs of similar length, each using one operation from ``edit_ops``.
    """
    num_runs = min(num_runs, num_edits)
    positions = sorted(
        rng.permutation(len(symbols) - num_edits + num_runs)[:num_runs].tolist()
    )
    edited, cursor, shift = [], 0, 0
    for run, (position, op_sample) in enumerate(
        zip(positions, rng.random(num_runs).tolist())
    ):
        run_length, (num_removed, num_inserted) = (
            num_edits + run
        ) // num_runs, edit_ops[int(op_sample * len(edit_ops))]
        edited += symbols[cursor : position + shift] + [UNKNOWN] * (
            num_inserted * run_length
        )
        cursor = position + shift + num_removed * run_length
        shift += run_length - 1
    return edited + symbols[cursor:]


def _pair_hashes(symbols: np.ndarray) -> np.ndarray:
    return (symbols[..., :-1] * np.uint32(0x9E3779B1) + symbols[..., 1:]) * np.uint32(
        0x85EBCA6B
    )


def _content_hashes(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    hashes = np.zeros(len(starts), dtype=np.uint64)
    for offset in range((ends - starts).max(initial=0)):
        hashes = hashes * HASH_FACTOR + symbols.take(starts + offset, mode="clip") * (
            starts + offset < ends
        )
    return hashes


def _concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
        counts.sum()
    )


def _parts(num_windows: int, walks: Walks) -> list[slice]:
    batch_size = max(1, WALKS_PER_BATCH // len(walks.sampled))
    return [
        slice(start, start + batch_size) for start in range(0, num_windows, batch_size)
    ]


def _candidate_regions(
    approx_starts: set[int], item_length: int, text_start: int, text_end: int
) -> list[list[int]]:
    """Return word ranges wide enough to contain a match near each approximate start, merging overlapping ranges."""
    regions = []
    for start in sorted(approx_starts):
        low = max(text_start, start - item_length)
        high = min(text_end, start + 2 * item_length)
        if regions and low <= regions[-1][1]:
            regions[-1][1] = high
        else:
            regions.append([low, high])
    return regions
