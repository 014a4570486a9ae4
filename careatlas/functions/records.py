"""Strict parsing of raw records: CSV lines and JSON tables.

Spark's built-in parsers are lenient: an unclosed quote runs to the end of the line, a JSON number is coerced
to a string, and text after the closing bracket is ignored. Ingestion must distinguish valid records from
malformed ones, so the format is validated first. All regex quantifiers are possessive, which keeps matching
linear and non-recursive regardless of record length.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from careatlas.functions.text import column

_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
CSV_RECORD_PATTERN = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"

_WHITESPACE = r"[ \t\r\n]*+"
_JSON_CELL_PATTERN = (
    r'(?:"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"|null)'
)


def _json_array_pattern(item_pattern: str) -> str:
    return rf"\[{_WHITESPACE}(?:{item_pattern}{_WHITESPACE}(?:,{_WHITESPACE}{item_pattern}{_WHITESPACE})*+)?+\]"


JSON_TABLE_PATTERN = rf"\A{_WHITESPACE}{_json_array_pattern(_json_array_pattern(_JSON_CELL_PATTERN))}{_WHITESPACE}\z"


def csv_fields(line: Column | str) -> Column:
    """Parse an RFC 4180 record into an array of fields; null if the line is malformed.

    Most lines are either unquoted or fully quoted with no embedded quotes, so they use a plain split as a fast path.
    """
    line = column(line)
    inner = _strip_quotes(line)
    is_quoted = line.startswith('"') & line.endswith('"') & (line != '"')
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    return (
        F.when(
            ~(line.contains('"') | line.contains("\r") | line.contains("\n")),
            F.split(line, ","),
        )
        .when(
            is_quoted & ~F.replace(inner, F.lit('","')).contains('"'),
            F.split(inner, '","'),
        )
        .when(
            line.rlike(CSV_RECORD_PATTERN), F.transform(raw_fields, _unquote_csv_field)
        )
    )


def format_csv_record(values: Iterable[Column]) -> Column:
    """Format values as an RFC 4180 record with minimal quoting. Nulls become empty fields."""
    fields = []
    for text in (F.coalesce(value.cast("string"), F.lit("")) for value in values):
        quoted_text = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        fields.append(F.when(text.rlike(r'[",\r\n]'), quoted_text).otherwise(text))
    return F.concat_ws(",", *fields)


def _strip_quotes(text: Column) -> Column:
    return F.substring(text, 2, F.length(text) - 2)


def _unquote_csv_field(field: Column) -> Column:
    return F.when(
        field.startswith('"'), F.replace(_strip_quotes(field), F.lit('""'), F.lit('"'))
    ).otherwise(field)


def json_table(document: Column | str) -> Column:
    """Parse a complete JSON array of arrays of strings or nulls; null for any other input."""
    document = column(document)
    return F.from_json(
        F.when(document.rlike(JSON_TABLE_PATTERN), document), "array<array<string>>"
    )
