"""Detect and redact personal data (PII) by anchor expansion.

One Aho-Corasick pass finds every anchor: at-signs, schemes, digits, and keywords such as "IBAN". Each anchor triggers
small deterministic parsers that expand it to a span and validate the result. A parser never rescans text it has
already consumed, so the runtime is linear in the text length and text without anchors needs only the one pass.
"""

from __future__ import annotations

from collections import defaultdict
from functools import partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from careatlas.llm.anchor_parsers import ADDED_KINDS, ANCHORS, BASE_KINDS, Span
from careatlas.llm.columns import apply_text_kernel

PII_KINDS = (*BASE_KINDS, *ADDED_KINDS)


def find_personal_data(text: Column | str) -> Column:
    """Return the PII spans ``(kind, start, end)`` in a text. Offsets are in code points, end exclusive.

    Spans are sorted by start, then by ``PII_KINDS`` order. Spans of the same base kind never overlap, but spans of
    different kinds may. A span of a kind in ``ADDED_KINDS`` is dropped if another span covers it. A null or empty
    text has no spans. Long texts are not truncated.
    """
    return apply_text_kernel(
        partial(_find_spans_batch, anchors=_build_automaton()),
        text,
        "array<struct<kind: string, start: int, end: int>>",
    )


def redact(text: Column | str) -> Column:
    """Replace each PII span with a placeholder such as ``[EMAIL]``. Overlapping spans share one placeholder.

    The result contains nothing that :func:`find_personal_data` would report. Nulls and texts without PII are unchanged.
    """
    return F.coalesce(
        apply_text_kernel(
            partial(_redact_batch, anchors=_build_automaton()), text, "string"
        ),
        text,
    )


def _build_automaton() -> ahocorasick.Automaton:
    """Build an automaton that maps each anchor to its length and the indices of the parsers it triggers."""
    parsers_by_anchor = defaultdict(list)
    for parser_id, (_, anchors) in enumerate(ANCHORS):
        for anchor in anchors:
            parsers_by_anchor[anchor].append(parser_id)
    automaton = ahocorasick.Automaton()
    for anchor, parser_ids in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), parser_ids))
    automaton.make_automaton()
    return automaton


def _find_spans(raw: bytes, anchors: ahocorasick.Automaton) -> list[Span]:
    # Lowercasing bytes only affects ASCII letters, so offsets are preserved.
    text = raw.decode(errors="replace")
    lowered = raw.lower().decode(errors="replace")
    consumed, candidates = [0] * len(ANCHORS), []
    for last_index, (length, parser_ids) in anchors.iter(lowered):
        start = last_index + 1 - length
        for parser_id in parser_ids:
            if start >= consumed[parser_id]:
                consumed[parser_id], spans = ANCHORS[parser_id][0](
                    text, start, last_index + 1, consumed[parser_id]
                )
                candidates += spans

    accepted, max_end = [], 0
    for span in sorted(
        candidates, key=lambda span: (span.start, PII_KINDS.index(span.kind))
    ):
        if span.kind in BASE_KINDS or span.end > max_end:
            accepted.append(span)
            max_end = max(max_end, span.end)
    return accepted


def _find_spans_batch(texts: list[bytes], anchors: ahocorasick.Automaton) -> pa.Array:
    span_type = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    return pa.array([_find_spans(text, anchors) for text in texts], pa.list_(span_type))


def _redact_batch(texts: list[bytes], anchors: ahocorasick.Automaton) -> pa.Array:
    """Redact a batch of texts, returning null for unchanged ones to avoid sending them back to the JVM."""
    results = []
    for raw in texts:
        masked = None
        # Masking part of a digit sequence can leave a remainder that is itself a valid number, so rescan.
        while spans := _find_spans(raw, anchors):
            raw = masked = _mask_spans(raw.decode(errors="replace"), spans).encode()
        results.append(masked)
    return pa.array(results, pa.string())


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
