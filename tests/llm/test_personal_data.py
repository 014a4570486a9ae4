"""Tests for the anchor-based PII parsers against reference regexes. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from careatlas.llm.anchor_parsers import BASE_KINDS
from careatlas.llm.personal_data import find_personal_data, redact
from careatlas.llm.queries import document_personal_data
from tests.llm.corpus import (
    edge_case_documents,
    get_physical_plan,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support import evaluate

FRAGMENTS = [
    *"a01@.-+ (%é\n",
    "+1 (555) 010-0199",
    *"25 256 007 12345 x@y.z 1.2.3.4 4111111111111111".split(),
]

EXTENDED_PII_CASES = {
    "Write to josé@exämple.org.": ("unicode_email", "josé@exämple.org"),
    "ann.lee [at] mail [dot] example dot org today": (
        "spelled_email",
        "ann.lee [at] mail [dot] example dot org",
    ),
    "mailto:ann%40example.org": ("spelled_email", "ann%40example.org"),
    "ftp://ann:pw!@localhost/x": ("url_login", "ann:pw!"),
    "from 2001:DB8::8a2e:370, then": ("ipv6", "2001:DB8::8a2e:370"),
    "at\n221 North 5th Street, Springfield": ("street_address", "221 North 5th Street"),
    "12 Elm St, upstairs": ("street_address", "12 Elm St"),
    "paid 4111 1111 1111 1111 12 27": ("embedded_card", "4111 1111 1111 1111"),
    "+1 (555) 010-0199 1234567 units": ("embedded_phone", "+1 (555) 010-0199"),
    "Tel.: (555) 010-0199. Thanks": ("local_phone", "(555) 010-0199"),
    "IBAN: GB82 WEST 1234 5698 7654 32 THANKS": ("iban", "GB82 WEST 1234 5698 7654 32"),
    "SSN is 078-05-1120": ("ssn", "078-05-1120"),
    "Account No. 0012345678.": ("account", "0012345678"),
}
NON_PII_TEXTS = [
    "std::vector at 12:30:45, hotel 5550100199, accounting 12345678",
    "IBAN GB00 WEST 1234 5698, SSN 000-12-3456, version 1.2.3 and 1.2.3.999",
    "see https://example.org/a:b@c or 3 long streets on Main Street",
    " ".join(map(str, range(1990, 2030))),
    generate_text(1, 500),
]


def is_luhn_valid(digits):
    return (
        sum(
            int(c)
            for i, d in enumerate(digits[::-1])
            for c in str(int(d) * (1 + i % 2))
        )
        % 10
        == 0
    )


def by_regular_expressions(text):
    def extract_digits(value):
        return re.sub("[^0-9]", "", value)

    rules = [
        (r"(?:[A-Za-z0-9._%+-]+)@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
        (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: all(int(octet) <= 255 for octet in value.split(".")),
        ),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    ]
    matches = sorted(
        (match.start(), rule_index, match.end())
        for rule_index, (pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if is_valid(match.group())
    )
    return [
        f"{BASE_KINDS[rule_index]}:{start}:{end}" for start, rule_index, end in matches
    ]


def generate_fuzz_texts(count):
    rng = random.Random(4)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 14))) for _ in range(count)]


def test_base_spans_match_reference_regexes(spark, tmp_path, medium_data):
    rows = [
        *read_rows(medium_data, "documents"),
        *enumerate(generate_fuzz_texts(20_000), start=10_000),
        *edge_case_documents(),
    ]
    result_df = document_personal_data(spark, write_corpus(tmp_path, documents=rows))
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1

    expected = Counter()
    for doc_id, text, *_ in rows:
        spans = by_regular_expressions(text)
        counts = (sum(span.startswith(kind) for span in spans) for kind in BASE_KINDS)
        expected[
            (
                doc_id,
                *counts,
                hashlib.sha256(",".join(spans).encode()).hexdigest(),
                *spans,
            )
        ] += 1
    actual = (
        (
            *row[:6],
            *(
                span
                for span in row.spans.split(",")
                if span.split(":")[0] in BASE_KINDS
            ),
        )
        for row in result_df.collect()
    )
    assert Counter(actual) == expected


def test_detects_extended_pii_kinds(spark):
    for text, spans in zip(
        EXTENDED_PII_CASES,
        evaluate(spark, find_personal_data("value"), list(EXTENDED_PII_CASES)),
    ):
        assert [
            (span["kind"], text[span["start"] : span["end"]]) for span in spans
        ] == [EXTENDED_PII_CASES[text]]


def test_non_pii_text_is_not_redacted(spark):
    assert evaluate(spark, redact("value"), [*NON_PII_TEXTS, "", None]) == [
        *NON_PII_TEXTS,
        "",
        None,
    ]


def test_no_pii_is_detected_after_redaction(spark):
    texts = [
        "\U0001f600 ann@example.org, 10.0.0.1 or +1 555 010 0199!",
        *EXTENDED_PII_CASES,
        *generate_fuzz_texts(5000),
    ]
    redacted = evaluate(spark, redact("value"), texts)
    assert redacted[0] == "\U0001f600 [EMAIL], [IP] or [PHONE]!"
    assert not any(map(by_regular_expressions, redacted))
    assert not any(evaluate(spark, find_personal_data("value"), redacted))


def test_long_runs_of_anchors_take_linear_time(spark):
    texts = [
        anchor * 50_000 + " x@y.z"
        for anchor in ("1", "a@", "999.", "+1", "://", ":a", "tel ", " [at]", " Road")
    ]
    assert all(
        spans[-1]["kind"] == "email"
        for spans in evaluate(spark, find_personal_data("value"), texts)
    )
