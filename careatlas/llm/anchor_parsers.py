"""Anchor strings for PII detection, and the parsers that expand each anchor match into a validated span.

Each parser takes the text, the anchor's ``start`` and ``end`` offsets, and ``floor``, the offset up to which it has
already consumed the text. It returns the new consumed offset and the accepted spans. A candidate that matches the
format but fails validation is still consumed.
"""

from __future__ import annotations

import ipaddress
import string
from collections.abc import Callable, Container, Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = (
    "unicode_email",
    "spelled_email",
    "url_login",
    "ipv6",
    "street_address",
    "embedded_card",
    "embedded_phone",
    "local_phone",
    "iban",
    "ssn",
    "account",
)

DIGITS = frozenset(string.digits)
HOST_CHARS = frozenset(string.ascii_letters + string.digits + "-")
LOCAL_PART_CHARS = HOST_CHARS | set("._%+")
PHONE_CHARS = DIGITS | set(" ().-")
IPV6_CHARS = frozenset(string.hexdigits + ":")
# Accented Latin, Greek and Cyrillic letters.
NON_ASCII_LETTERS = frozenset(filter(str.isalpha, map(chr, range(0xC0, 0x530))))

OBFUSCATED_DOTS = (" [dot] ", " (dot) ", " dot ", "[dot]", "(dot)", ".")
STREET_TYPES = (
    "street",
    "st.",
    "st,",
    "avenue",
    "ave",
    "road",
    "rd",
    "lane",
    "drive",
    "boulevard",
    "blvd",
)
# Tokens allowed between a keyword and its value, as in "account number is: ".
FILLER_TOKENS = ("number", "no", "nr", "id", "is", " ", "\t", ":", "#", "=", ".")
# Digit group lengths of printed card number formats.
CARD_LAYOUTS = (
    [4, 4, 4, 4],
    [4, 6, 5],
    [4, 6, 4],
    *([length] for length in range(14, 20)),
)
# Maximum distance that an address or keyword-prefixed number extends from its anchor.
MAX_SCAN_CHARS = 48


class Span(NamedTuple):
    """A PII match with code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


ParseResult = tuple[int, list[Span]]


def _scan_right(text: str, pos: int, allowed: Container[str]) -> int:
    while pos < len(text) and text[pos] in allowed:
        pos += 1
    return pos


def _scan_left(text: str, pos: int, allowed: Container[str], floor: int) -> int:
    while pos > floor and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _iter_groups(
    text: str, pos: int, allowed: Container[str], separators: tuple[str, ...]
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` for runs of allowed characters joined by single separators, starting at ``pos``."""
    while (end := _scan_right(text, pos, allowed)) > pos:
        yield pos, end
        pos = end + next(
            (
                len(separator)
                for separator in separators
                if text.startswith(separator, end)
            ),
            0,
        )


def _extract_digits(value: str) -> str:
    return "".join(filter(DIGITS.__contains__, value))


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_terms = (
        sum(divmod(int(digit) * (1 + index % 2), 10))
        for index, digit in enumerate(digits)
    )
    return 14 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_iban(value: str) -> bool:
    code = value.replace(" ", "")
    has_valid_format = (
        15 <= len(code) <= 34 and code[:2].isalpha() and code[2:4].isdigit()
    )
    return (
        has_valid_format
        and int("".join(str(int(char, 36)) for char in code[4:] + code[:4])) % 97 == 1
    )


def _is_ssn(value: str) -> bool:
    digits = _extract_digits(value)
    area = digits[:3]
    group = digits[3:5]
    serial = digits[5:]
    return (
        len(digits) == 9
        and "000" < area < "900"
        and area != "666"
        and group != "00"
        and serial != "0000"
    )


def _digit_count_between(value: str, least: int, most: int) -> bool:
    return least <= len(_extract_digits(value)) <= most


def _parse_email(
    text: str,
    start: int,
    end: int,
    floor: int,
    mailbox: Container[str] = LOCAL_PART_CHARS,
    host: Container[str] = HOST_CHARS,
) -> ParseResult:
    left = _scan_left(text, start, mailbox, floor)
    labels = list(_iter_groups(text, end, host, (".",)))
    if left == start or len(labels) < 2:
        return end, []
    return labels[-1][1], [Span("email", left, labels[-1][1])]


_parse_extended_email = partial(
    _parse_email,
    mailbox=LOCAL_PART_CHARS | NON_ASCII_LETTERS,
    host=HOST_CHARS | NON_ASCII_LETTERS,
)


def _parse_unicode_email(text: str, start: int, end: int, floor: int) -> ParseResult:
    stop, spans = _parse_extended_email(text, start, end, floor)
    return stop, [
        span._replace(kind="unicode_email")
        for span in spans
        if not text[span.start : span.end].isascii()
    ]


def _parse_obfuscated_email(text: str, start: int, end: int, floor: int) -> ParseResult:
    local_part_end = _scan_left(text, start, " ", floor)
    left = _scan_left(text, local_part_end, LOCAL_PART_CHARS, floor)
    labels = list(
        _iter_groups(text, _scan_right(text, end, " "), HOST_CHARS, OBFUSCATED_DOTS)
    )
    if (
        left == local_part_end
        or len(labels) < 2
        or not text[slice(*labels[-1])].isalpha()
    ):
        return end, []
    return labels[-1][1], [Span("spelled_email", left, labels[-1][1])]


def _parse_url_credentials(text: str, start: int, end: int, floor: int) -> ParseResult:
    stop = end
    while stop < len(text) and text[stop] not in "/?#@" and not text[stop].isspace():
        stop += 1
    return end, (
        [Span("url_login", end, stop)]
        if text.startswith("@", stop) and ":" in text[end:stop]
        else []
    )


def _parse_ipv4(text: str, start: int, end: int, floor: int) -> ParseResult:
    left = _scan_left(text, start, DIGITS, floor)
    groups = list(islice(_iter_groups(text, left, DIGITS, (".",)), 4))
    if len(groups) < 4:
        return end, []
    octets = (
        text[group_start:group_end].lstrip("0").zfill(3)
        for group_start, group_end in groups
    )
    stop = groups[-1][1]
    return stop, (
        [Span("ip", left, stop)]
        if all(len(octet) == 3 and octet <= "255" for octet in octets)
        else []
    )


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> ParseResult:
    left = _scan_left(text, start, IPV6_CHARS, floor)
    stop = _scan_right(text, end, IPV6_CHARS)
    value = text[left:stop]
    inside_word = text[left - 1 : left].isalnum() or text[stop : stop + 1].isalnum()
    if (
        inside_word
        or sum(map(bool, value.split(":"))) < 3
        or not _extract_digits(value)
    ):
        return stop, []
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return stop, []
    return stop, [Span("ipv6", left, stop)]


def _parse_card(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Match a digit sequence as a card number, falling back to card numbers embedded among adjacent numbers."""
    groups = list(_iter_groups(text, start, DIGITS, (" ", "-")))
    stop = groups[-1][1]
    if stop - start < 14:
        return stop, []
    if _is_card(text[start:stop]):
        return stop, [Span("card", start, stop)]
    spans = []
    lengths = [group_end - group_start for group_start, group_end in groups]
    for start_idx, (group_start, _) in enumerate(groups):
        for layout in CARD_LAYOUTS:
            end_idx = start_idx + len(layout)
            # In a longer run of four-digit groups, such as a list of years, one in ten windows passes Luhn by chance.
            in_four_digit_run = (
                layout[0] == 4
                and 4
                in lengths[start_idx - 1 : start_idx] + lengths[end_idx : end_idx + 1]
            )
            if (
                lengths[start_idx:end_idx] == layout
                and not in_four_digit_run
                and _is_card(text[group_start : groups[end_idx - 1][1]])
            ):
                spans.append(Span("embedded_card", group_start, groups[end_idx - 1][1]))
    return stop, spans


def _parse_phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Match an international phone number, using the shortest valid prefix of groups if another number follows it."""
    stop = _scan_left(text, _scan_right(text, end, PHONE_CHARS), " ().-", end)
    if _digit_count_between(text[start:stop], 10, 15):
        return stop, [Span("phone", start, stop)]
    for prefix_end in range(end, min(stop, start + MAX_SCAN_CHARS)):
        if text[prefix_end] == " " and _digit_count_between(
            text[start:prefix_end], 10, 15
        ):
            return stop, [
                Span(
                    "embedded_phone", start, _scan_left(text, prefix_end, " ().-", end)
                )
            ]
    return stop, []


def _parse_street_address(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Match a house number followed by up to three capitalized or ordinal words and a street type."""
    if not text[start + 1].isupper() or (
        text[end - 1].isalpha() and text[end : end + 1].isalpha()
    ):
        return floor, []
    left = start
    stop = _scan_left(text, end, ",", start)
    for word_count, word in enumerate(
        reversed(
            text[max(floor, start - MAX_SCAN_CHARS) : start]
            .replace("\n", " ")
            .split(" ")[-4:]
        )
    ):
        left -= len(word) + 1
        if word_count and word.isdigit() and len(word) <= 6:
            return stop, [Span("street_address", left + 1, stop)]
        if not word.isalnum() or word[0].islower():
            break
    return floor, []


def _parse_after_keyword(
    text: str,
    start: int,
    end: int,
    floor: int,
    kind: str,
    allowed: Container[str],
    valid: Callable[[str], bool],
) -> ParseResult:
    """Match the longest valid value that follows a keyword and ends on a group boundary."""
    if text[start - 1 : start].isalpha() or text[end : end + 1].isalpha():
        return floor, []
    window, pos = text[end : end + 2 * MAX_SCAN_CHARS], 0
    while filler := next(
        (
            token
            for token in FILLER_TOKENS
            if window[pos:].startswith((token, token.title()))
        ),
        None,
    ):
        pos += len(filler)
    for stop in range(_scan_right(window, pos, allowed), pos, -1):
        if (
            window[stop - 1].isalnum()
            and not text[end + stop : end + stop + 1].isalnum()
            and valid(window[pos:stop])
        ):
            return end + stop, [Span(kind, end + pos, end + stop)]
    return floor, []


# Each parser paired with the lowercase anchors that trigger it.
ANCHORS: list[tuple[Callable[[str, int, int, int], ParseResult], list[str]]] = [
    (_parse_email, ["@"]),
    (_parse_ipv4, [f"{digit}." for digit in string.digits]),
    (_parse_card, list(string.digits)),
    (_parse_phone, [f"+{digit}" for digit in string.digits]),
    (_parse_unicode_email, ["@"]),
    (_parse_obfuscated_email, ["[at]", "(at)", "%40"]),
    (_parse_url_credentials, ["://"]),
    (_parse_ipv6, [f":{digit}" for digit in "0123456789abcdef"]),
    (_parse_street_address, [f" {name}" for name in STREET_TYPES]),
    (
        partial(
            _parse_after_keyword,
            kind="local_phone",
            allowed=PHONE_CHARS,
            valid=partial(_digit_count_between, least=7, most=15),
        ),
        ["tel", "telephone", "phone", "mobile", "fax"],
    ),
    (
        partial(
            _parse_after_keyword,
            kind="iban",
            allowed=string.ascii_uppercase + string.digits + " ",
            valid=_is_iban,
        ),
        ["iban"],
    ),
    (
        partial(
            _parse_after_keyword,
            kind="ssn",
            allowed=string.digits + " -",
            valid=_is_ssn,
        ),
        ["ssn", "social security"],
    ),
    (
        partial(
            _parse_after_keyword,
            kind="account",
            allowed=string.digits + " -",
            valid=partial(_digit_count_between, least=6, most=19),
        ),
        ["account", "acct", "routing", "card", "passport", "mrn", "medical record"],
    ),
]
