"""Edge-case tests for column expressions. All IDs and malformed strings are synthetic."""

from __future__ import annotations

import itertools
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from careatlas.functions.npi import npi_defect
from careatlas.functions.postal import (
    first_five,
    restored_code,
    standard_zip,
    zero_padded,
)
from careatlas.functions.records import csv_fields, json_table
from careatlas.functions.text import (
    as_date,
    as_integer,
    as_number,
    clean_name,
    cleaned_name,
    folded,
    unaccented,
)
from tests.support import evaluate

# Each case is (function, {input: expected output}, inputs that must return null).
CASES = [
    (
        as_integer,
        {"01": 1, " 2 ": 2, "-7": -7, "+3": 3},
        ["", "1.0", "\t1", "1\n", "١", "1e3", "9" * 20],
    ),
    (
        as_number,
        {"1": 1.0, ".5": 0.5, "2.": 2.0, " 25E-2 ": 0.25},
        ["", "#N/A", "NaN", "inf", "1d", "0x1p3", "1e999"],
    ),
    (
        as_date,
        {"02/29/2020": date(2020, 2, 29)},
        ["02/29/2021", "2/9/2020", "2020-02-09", "01/01/0000", "01/01/2020 "],
    ),
    (first_five, {"010019999": "01001", "471": "471", " 4711-": " 4711"}, [""]),
    (
        standard_zip,
        {
            "4711": "04711",
            "47110001": "04711",
            "04711-0001": "04711",
            " 047 11": "04711",
            "04711": "04711",
        },
        ["", "-", "0471100012", "4711\t", "K1A0B1", "٠٤٧١١"],
    ),
    (
        restored_code,
        {"501": "00501", " 1001 ": "01001", "01001": "01001"},
        ["", "123456", "10-01"],
    ),
    (zero_padded, {"1001": "01001", "123456": "123456"}, []),
    (folded, {" josé ": "JOSÉ", "a\t": "A\t", "Straße": "STRASSE"}, ["", "  "]),
    (unaccented, {"Muñoz-Åberg": "MUNOZ-ABERG", "plain": "PLAIN"}, []),
    (
        cleaned_name,
        {"Name (Legal)": "name__legal_", "a\r\nb": "a__b", "réf𝒜": "r_f_", "": ""},
        [],
    ),
    (
        csv_fields,
        {"": [""], ",": ["", ""], 'a\\,"b,""c"': ["a\\", 'b,"c']},
        ['"open', 'a"b', '"a"b', ' "a"'],
    ),
    (
        json_table,
        {' [["a\\u00e9", null], []]\n': [["aé", None], []]},
        ["", '[["a"]', '[["a"]]x', "[[1]]", "[null]"],
    ),
    (
        npi_defect,
        {
            "1234567890": "bad_check_digit",
            "123456789": "bad_format",
            "1234567893\n": "bad_format",
            "": "bad_format",
        },
        ["1234567893"],
    ),
]


@pytest.mark.parametrize(
    ("function", "read", "refused"), CASES, ids=[case[0].__name__ for case in CASES]
)
def test_column_function_returns_expected_values(spark, function, read, refused):
    expected = {**read, **dict.fromkeys([*refused, None])}
    assert (
        dict(zip(expected, evaluate(spark, function("value"), list(expected))))
        == expected
    )


def read_by_hand(line: str) -> list[str] | None:
    """Parse a CSV line with a reference RFC 4180 state machine. Return None if it is malformed."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted" and char == '"':
            state = "closed"
        elif state == "quoted" or (state == "closed" and char == '"'):
            fields[-1], state = fields[-1] + char, "quoted"
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif state == "start" and char == '"':
            state = "quoted"
        elif state == "closed" or char == '"':
            return None
        else:
            fields[-1], state = fields[-1] + char, "plain"
    return None if state == "quoted" else fields


def test_csv_fields_matches_rfc_4180_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(10)
        for chars in itertools.product('",𝒜', repeat=length)
    ]
    assert evaluate(spark, csv_fields("value"), lines) == [*map(read_by_hand, lines)]


def test_parses_very_long_records_without_truncation(spark):
    quoted_field = '"' + 'x""' * 200_000 + '"'
    assert evaluate(
        spark, csv_fields("value"), [quoted_field + ",a" * 50_000, quoted_field[:-1]]
    ) == [
        ['x"' * 200_000, *["a"] * 50_000],
        None,
    ]
    assert evaluate(
        spark, json_table("value"), ["[" + '["a\\n"],' * 100_000 + "[]]"]
    ) == [[["a\n"]] * 100_000 + [[]]]


@given(st.text())
def test_clean_name_preserves_length_and_is_idempotent(name):
    cleaned = clean_name(name)
    assert len(cleaned) == len(name)
    assert clean_name(cleaned) == cleaned
