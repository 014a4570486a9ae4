"""Vectorized tokenization of text batches based on Unicode script."""

from __future__ import annotations

import functools
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Unicode ranges of the major scripts, grouped by whether they separate words with spaces.
SPACED_SCRIPTS = {
    "Latin": [
        (0x0041, 0x036F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
}
UNSPACED_SCRIPTS = {
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

# Script IDs. The named scripts are numbered after these three, in the order listed above.
SEPARATOR, NUMBER, OTHER_LETTER = range(3)
FIRST_UNSPACED = OTHER_LETTER + 1 + len(SPACED_SCRIPTS)
SCRIPT_COUNT = FIRST_UNSPACED + len(UNSPACED_SCRIPTS)

# Exclusive upper bound on the code points of letters.
LETTER_CODE_POINT_LIMIT = 0x34000


class Words(NamedTuple):
    """The words of a batch of texts, flattened and dictionary-encoded.

    Text ``t`` contains the words from ``first[t]`` up to ``first[t + 1]``. Word ``w`` is ``distinct[codes[w]]`` and
    spans the code points from ``starts[w]`` up to ``ends[w]`` of text ``owners[w]``.
    """

    first: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    distinct: list[str]


@functools.cache
def script_table(numbers: bool) -> np.ndarray:
    """Map code points to script IDs. Word characters are letters, marks and, if ``numbers`` is set, digits."""
    categories = np.array(
        [
            unicodedata.category(chr(point))[0]
            for point in range(LETTER_CODE_POINT_LIMIT + 1)
        ]
    )
    table = np.full(len(categories), OTHER_LETTER, dtype=np.uint8)
    for script_id, ranges in enumerate(
        [*SPACED_SCRIPTS.values(), *UNSPACED_SCRIPTS.values()], start=OTHER_LETTER + 1
    ):
        for low, high in ranges:
            table[low : high + 1] = script_id
    table[(categories != "L") & (categories != "M")] = SEPARATOR
    table[categories == "N"] = NUMBER if numbers else SEPARATOR
    return table


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)


def split_words(texts: list[str], scripts: np.ndarray) -> Words:
    """Tokenize texts into runs of same-script characters, or single characters for scripts without spaces."""
    joined = " ".join(texts) + " "
    points = code_points(joined)
    script_ids = scripts.take(points, mode="clip")
    boundaries = (
        np.flatnonzero(
            (script_ids[1:] != script_ids[:-1]) | (script_ids[1:] >= FIRST_UNSPACED)
        )
        + 1
    )
    offsets = np.concatenate([[0], boundaries, [len(points)]])
    word_run_idx = np.flatnonzero(script_ids[offsets[:-1]])
    starts = offsets[word_run_idx]
    ends = offsets[word_run_idx + 1]

    runs = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (offsets * 4, points))],
    )
    encoded = runs.take(word_run_idx).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    sample_idx = np.empty(len(encoded.dictionary), dtype=np.intp)
    sample_idx[codes] = np.arange(len(codes))
    vocabulary = [
        joined[start:end]
        for start, end in zip(starts[sample_idx].tolist(), ends[sample_idx].tolist())
    ]

    text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    first_word_idx = np.searchsorted(starts, text_offsets)
    text_ids = np.repeat(np.arange(len(texts)), np.diff(first_word_idx))
    base_offsets = text_offsets[text_ids]
    return Words(
        first_word_idx,
        text_ids,
        starts - base_offsets,
        ends - base_offsets,
        codes,
        vocabulary,
    )
