"""Parsing and normalization of string columns.

All source values arrive as strings. Spark's casts accept formats that are invalid in these sources (tabs around
digits, ``1d``, ``NaN``, ``2020-1``), so each parser validates the format first and returns null on a mismatch.
"""

from __future__ import annotations

import re
import unicodedata
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
NUMBER_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
DATE_PATTERN = r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"
NOT_ALPHANUMERIC = "[^A-Za-z0-9]"

# Map accented uppercase Latin letters to their base letters using Unicode NFD decomposition.
_BASE_LETTERS = {
    letter: base
    for letter in map(chr, range(0xC0, 0x180))
    if letter.isupper() and (base := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def column(value: Column | str) -> Column:
    """Accept a column or its name, as Spark's own functions do."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return F.nullif(text, F.lit(""))


def folded(text: Column | str) -> Column:
    """Trim and uppercase a name, street or state for comparison; null if empty."""
    return empty_to_null(F.upper(F.trim(text)))


def unaccented(text: Column | str) -> Column:
    """Uppercase the text and strip accents from Latin letters."""
    translated = F.translate(
        F.upper(text), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return F.when(F.octet_length(text) == F.length(text), F.upper(text)).otherwise(
        translated
    )


def remove_chars(text: Column | str, characters: str) -> Column:
    """Remove a small set of characters. ``replace`` operates on bytes, whereas ``translate`` decodes each character."""
    return reduce(
        lambda acc, character: F.replace(acc, F.lit(character)),
        characters,
        column(text),
    )


def as_integer(text: Column | str) -> Column:
    """Parse ASCII digits, with an optional sign and surrounding spaces, as a bigint."""
    text = column(text)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def as_number(text: Column | str) -> Column:
    """Parse a finite decimal number, with an optional exponent, as a double."""
    text = column(text)
    number = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def as_date(text: Column | str) -> Column:
    """Parse a valid calendar date in strict ``MM/DD/YYYY`` format."""
    text = column(text)
    iso_date = F.concat_ws("-", text.substr(7, 4), text.substr(1, 2), text.substr(4, 2))
    return F.when(text.rlike(DATE_PATTERN), iso_date.try_cast("date"))


def clean_name(name: str) -> str:
    """Lowercase a column name, replacing each character that is not ASCII alphanumeric with an underscore."""
    return re.sub(NOT_ALPHANUMERIC, "_", name).lower()


def cleaned_name(name: Column | str) -> Column:
    """Apply the :func:`clean_name` rules to column values, such as parsed header fields."""
    return F.lower(F.regexp_replace(name, NOT_ALPHANUMERIC, "_"))
