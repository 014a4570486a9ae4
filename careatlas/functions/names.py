"""Name normalization for record matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from careatlas import columns as C
from careatlas.functions.provider import FACILITY, PERSON, parse_entity_type
from careatlas.functions.text import empty_to_null, unaccented, remove_chars

# Legal entity suffixes, which are often omitted or inconsistent.
LEGAL_FORMS = (
    "COMPANY",
    "CORP",
    "CORPORATION",
    "INC",
    "INCORPORATED",
    "LLC",
    "LLP",
    "LTD",
    "PA",
    "PC",
    "PLLC",
)


def identifying_name() -> Column:
    """Return a person's first and last name (both required) or a facility's name, trimmed but not normalized."""
    first_name, last_name, legal_name, other_name = (
        empty_to_null(F.trim(name))
        for name in (C.FIRST_NAME, C.LAST_NAME, C.LEGAL_NAME, C.OTHER_NAME)
    )
    type_code = parse_entity_type()
    return F.when(
        type_code == PERSON, F.concat(first_name, F.lit(" "), last_name)
    ).when(type_code == FACILITY, F.coalesce(legal_name, other_name))


def normalize_name(name: Column | str) -> Column:
    """Uppercase a name and strip accents, punctuation and any legal suffix; null if the result is empty."""
    text = F.replace(remove_chars(unaccented(name), ".'"), F.lit("&"), F.lit(" AND "))
    normalized = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]++", " "))
    return empty_to_null(
        F.regexp_replace(normalized, rf" (?:{'|'.join(LEGAL_FORMS)})\z", "")
    )
