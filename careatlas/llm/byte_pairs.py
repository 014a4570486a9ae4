"""Byte-level byte-pair encoding (BPE) and decoding for a given vocabulary, matching tiktoken's output.

Text is pre-tokenized into pieces with a regex. Within each piece, the lowest-ranked adjacent pair is merged
repeatedly, with ties going to the leftmost pair. A segment tree over the piece's byte positions tracks the minimum,
so each merge costs three O(log n) point updates instead of a scan. Merges are vectorized across pieces, one tree per
array row, until only a few rows remain active. Pieces are deduplicated within each slice of texts before merging.

Letters and numbers follow Unicode 16, as in tiktoken, even though the ``regex`` package supports later versions.
"""

from __future__ import annotations

import base64
import itertools
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from careatlas.llm.columns import decode_utf8, apply_text_kernel

# Default vocabulary file and its pre-tokenization pattern.
RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code point ranges that are unassigned in Unicode 16 but contain letters and numbers in later versions.
POST_UNICODE_16_CHARS = (
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD-\uA7F1\uAB6C-\uAB6D"
    r"\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EEE\U00011B0A\U00011DB0-\U00011DF1\U0001246F"
    r"\U00012475-\U0001247F\U00012550-\U00012686\U00016EA0-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF"
    r"\U00018CD6-\U00018CDA\U00018D09-\U000191D2\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24"
    r"\U0001DF2B-\U0001DFFF\U0001E6C0-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD"
    r"\U000323B0-\U0003FC3F"
)
# The leading character class is a fast path: Latin, Greek and Cyrillic text skips the range checks.
POST_UNICODE_16_PATTERN = re.compile(rf"[^\x00-\u0557](?<=[{POST_UNICODE_16_CHARS}])")

# Sentinel for an empty token position, and for the rank of a pair that cannot be merged.
NO_RANK = 2**31 - 1

# Larger slices benefit more from piece deduplication. The leaf limit keeps a batch of trees within the CPU cache.
SLICE_BYTES = 16 * 1024 * 1024
LEAVES_PER_BATCH = 1 << 16

# The fixed overhead of one vectorized step is roughly the cost of this many scalar merges.
FEW_ROWS = 16

# Texts with more characters than this are pre-tokenized lazily to avoid holding all their pieces in memory.
LONG_TEXT_THRESHOLD = 1_000_000


class MinSegmentTree:
    """View of one tree in a :class:`MinSegmentTreeBatch`, for scalar queries and updates."""

    def __init__(self, nodes: np.ndarray) -> None:
        self._nodes = memoryview(nodes)
        self._width = len(nodes) // 2

    def minimum(self) -> tuple[int, int]:
        """Return the lowest rank and its leftmost position."""
        return divmod(self._nodes[1], self._width)

    def update(self, position: int, rank: int) -> None:
        """Set the rank at ``position`` and propagate toward the root, stopping at the first unchanged node."""
        nodes = self._nodes
        node = self._width + position
        min_value = rank * self._width + position
        while node and nodes[node] != min_value:
            nodes[node] = min_value
            if (sibling := nodes[node ^ 1]) < min_value:
                min_value = sibling
            node >>= 1


class MinSegmentTreeBatch:
    """A batch of min segment trees, one per row of ``ranks``. The row width must be a power of two.

    Nodes store ``rank * width + position``, so the minimum is the lowest rank, with ties going to the leftmost.
    """

    def __init__(self, ranks: np.ndarray) -> None:
        self._width = width = ranks.shape[1]
        nodes = np.empty((len(ranks), 2 * width), dtype=np.int64)
        nodes[:, width:] = ranks * width + np.arange(width)
        while width := width // 2:
            children = nodes[:, 2 * width : 4 * width]
            nodes[:, width : 2 * width] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        self._nodes = nodes.ravel()

    def minimum(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lowest rank and its leftmost position for each of the given rows."""
        return np.divmod(self._nodes[rows * 2 * self._width + 1], self._width)

    def update(
        self, rows: np.ndarray, positions: np.ndarray, ranks: np.ndarray
    ) -> None:
        """Set the ranks at the given rows and positions, and propagate the changes to the roots."""
        row_offsets = rows * 2 * self._width
        nodes = positions + self._width
        self._nodes[row_offsets + nodes] = ranks * self._width + positions
        for _ in range(self._width.bit_length() - 1):
            nodes >>= 1
            parents = row_offsets + nodes
            left = parents + nodes
            self._nodes[parents] = np.minimum(
                self._nodes.take(left), self._nodes.take(left + 1)
            )

    def single(self, row: int) -> MinSegmentTree:
        """Return a view of one row's tree that shares memory with this batch."""
        return MinSegmentTree(self._nodes.reshape(-1, 2 * self._width)[row])


class BytePairCodec:
    """BPE encoder and decoder. ``ranks`` maps each token's bytes to its rank, which is also its token id."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if missing := [value for value in range(256) if bytes([value]) not in ranks]:
            raise ValueError(
                f"A byte-level vocabulary needs a token for every byte, but lacks {missing}"
            )
        self._pattern = pattern
        self._byte_ids = np.array([ranks[bytes([value])] for value in range(256)])
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        merges = [
            (ranks[a] << 32 | ranks[b], rank)
            for a, b, rank in splits
            if a in ranks and b in ranks
        ]
        self._pairs, self._merged = np.array(
            [*sorted(merges), (NO_RANK << 32 | NO_RANK, NO_RANK)]
        ).T.copy()

    @classmethod
    def from_file(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> BytePairCodec:
        """Load a ``.tiktoken`` rank file, defaulting to ``RANK_FILE`` in the ``$TOKENIZER_DIR`` directory.

        The file is read on the driver; the vocabulary is shipped to executors with their tasks.
        """
        fields = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], RANK_FILE))
            .read_bytes()
            .split()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in zip(fields[::2], fields[1::2])
            },
            pattern,
        )

    def encode(self, text: Column | str) -> Column:
        """Encode a text column as token ids, without truncation.

        Special tokens are treated as ordinary text. Null or empty text yields an empty array.
        """
        return apply_text_kernel(self.encode_texts, text, "array<int>", SLICE_BYTES)

    def decode(self, ids: Column | str) -> Column:
        """Decode a column of token ids to bytes. Null input returns null, and an unknown id fails the job."""

        def decode_ids(batch: pa.Array) -> pa.Array:
            return self.decode_ids(batch)

        return F.arrow_udf(decode_ids, "binary")(ids)

    def encode_texts(self, texts: list[bytes]) -> pa.ListArray:
        """Encode a batch of UTF-8 texts. This is the executor-side implementation of :meth:`encode`."""
        splitter = regex.compile(self._pattern)
        piece_to_index = defaultdict(itertools.count().__next__)
        piece_indices, offsets = array("i"), [0]
        for text in decode_utf8(texts):
            piece_indices.extend(
                map(piece_to_index.__getitem__, _pretokenize(text, splitter))
            )
            offsets.append(len(piece_indices))
        encoded = self._encode_pieces(pa.array(list(piece_to_index), pa.binary())).take(
            np.asarray(piece_indices)
        )
        return pa.ListArray.from_arrays(encoded.offsets.take(offsets), encoded.values)

    def decode_ids(self, ids: pa.ListArray) -> pa.Array:
        """Decode a batch of token id lists. This is the executor-side implementation of :meth:`decode`."""
        tokens = self._tokens.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("A token id is null or not in the vocabulary")
        offsets = np.cumsum([0, *pc.list_value_length(ids).fill_null(0).to_pylist()])
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids for each piece. Pieces already in the vocabulary skip merging."""
        lengths = pc.binary_length(pieces).to_numpy().astype(np.intp)
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        ids = self._byte_ids[np.frombuffer(pieces.buffers()[2], np.uint8, offsets[-1])]
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(NO_RANK).to_numpy()
        is_token = vocab_ids != NO_RANK
        ids[np.repeat(is_token, lengths)] = NO_RANK
        ids[offsets[:-1][is_token]] = vocab_ids[is_token]

        widths = 1 << np.frexp(lengths)[1].astype(np.intp)
        for width in np.unique(widths[~is_token]).tolist():
            bucket = np.flatnonzero((widths == width) & ~is_token)
            batch_size = max(1, LEAVES_PER_BATCH // width)
            for batch in np.split(bucket, range(batch_size, len(bucket), batch_size)):
                valid_mask = np.arange(width) < lengths[batch, None]
                positions = (offsets[batch, None] + np.arange(width))[valid_mask]
                tokens = np.full(valid_mask.shape, NO_RANK)
                tokens[valid_mask] = ids[positions]
                self._merge(tokens)
                ids[positions] = tokens[valid_mask]
        token_starts = np.flatnonzero(ids != NO_RANK)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_starts, offsets), ids[token_starts].astype(np.int32)
        )

    def _merge(self, tokens: np.ndarray) -> None:
        """Apply BPE merges to each row in place until no mergeable pair remains.

        Each token is stored at the position of its first byte. Every row must end in at least one empty position,
        which also serves as the predecessor of the first token.
        """
        num_rows, width = tokens.shape
        trees = MinSegmentTreeBatch(self._rank(tokens, np.roll(tokens, -1, axis=1)))
        next_pos, prev_pos = (
            np.tile(np.roll(np.arange(width), shift), num_rows) for shift in (-1, 1)
        )
        rows, tokens = np.arange(num_rows), tokens.ravel()
        while len(rows := rows[trees.minimum(rows)[0] != NO_RANK]) > FEW_ROWS:
            (merged_ids, left), row_offsets = trees.minimum(rows), rows * width
            before = prev_pos[row_offsets + left]
            right = next_pos[row_offsets + left]
            after = next_pos[row_offsets + right]
            tokens[row_offsets + left], tokens[row_offsets + right] = (
                merged_ids,
                NO_RANK,
            )
            next_pos[row_offsets + left], prev_pos[row_offsets + after] = after, left
            neighbours = tokens[row_offsets + np.array([before, left, after])]
            ranks = np.vstack(
                [
                    self._rank(neighbours[:2], neighbours[1:]),
                    np.full(len(rows), NO_RANK),
                ]
            )
            trees.update(rows, np.array([before, left, right]), ranks)
        for row in rows:
            row_views = (
                memoryview(values.reshape(num_rows, width)[row])
                for values in (tokens, prev_pos, next_pos)
            )
            self._merge_alone(trees.single(row), *row_views)

    def _merge_alone(
        self,
        tree: MinSegmentTree,
        tokens: memoryview,
        prev_pos: memoryview,
        next_pos: memoryview,
    ) -> None:
        """Finish merging one row with scalar operations, e.g. for a long run of letters without spaces."""
        get_rank = self._rank_of_pair.get
        for merged_id, left in iter(tree.minimum, (NO_RANK, 0)):
            before, right = prev_pos[left], next_pos[left]
            after = next_pos[right]
            tokens[left], tokens[right] = merged_id, NO_RANK
            next_pos[left], prev_pos[after] = after, left
            tree.update(right, NO_RANK)
            tree.update(before, get_rank(tokens[before] << 32 | merged_id, NO_RANK))
            tree.update(left, get_rank(merged_id << 32 | tokens[after], NO_RANK))

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._merged.tolist()))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``NO_RANK`` if the pair cannot be merged."""
        pair_keys = left << 32 | right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._merged[indices], NO_RANK
        )


def _pretokenize(text: str, splitter: regex.Pattern) -> Iterable[str]:
    """Split ``text`` into pieces, treating letters and numbers added after Unicode 16 as generic symbols."""
    masked_text, num_masked = (
        (text, 0) if text.isascii() else POST_UNICODE_16_PATTERN.subn("\ufffd", text)
    )
    if num_masked or len(text) > LONG_TEXT_THRESHOLD:
        return (
            text[match.start() : match.end()]
            for match in splitter.finditer(masked_text)
        )
    return splitter.findall(text)
