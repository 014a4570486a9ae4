"""Parse US street addresses and normalize them to the USPS standard."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from careatlas.functions.text import unaccented, remove_chars

# Standard abbreviations (USPS Publication 28), each mapped to its common spelling variants.
ROAD_TYPES = {
    "ALY": "ALLEY",
    "AVE": "AVENUE AV AVEN",
    "BLVD": "BOULEVARD BOUL",
    "BYP": "BYPASS",
    "CIR": "CIRCLE",
    "CT": "COURT",
    "CTR": "CENTER CENTRE",
    "CV": "COVE",
    "DR": "DRIVE DRV",
    "EXPY": "EXPRESSWAY EXPWY",
    "FWY": "FREEWAY",
    "HWY": "HIGHWAY",
    "LN": "LANE",
    "LOOP": "",
    "PIKE": "",
    "PKWY": "PARKWAY PKY",
    "PL": "PLACE",
    "PLZ": "PLAZA",
    "RD": "ROAD",
    "RTE": "ROUTE",
    "SQ": "SQUARE",
    "ST": "STREET STR",
    "TER": "TERRACE",
    "TPKE": "TURNPIKE",
    "TRL": "TRAIL",
    "WAY": "WY",
    "XING": "CROSSING",
}
DIRECTIONS = {
    "N": "NORTH",
    "NE": "NORTHEAST",
    "E": "EAST",
    "SE": "SOUTHEAST",
    "S": "SOUTH",
    "SW": "SOUTHWEST",
    "W": "WEST",
    "NW": "NORTHWEST",
}
UNIT_TYPES = {
    "#": "",
    "APT": "APARTMENT",
    "BLDG": "BUILDING",
    "DEPT": "DEPARTMENT",
    "FL": "FLOOR FLR",
    "OFC": "OFFICE",
    "RM": "ROOM",
    "STE": "SUITE",
    "UNIT": "",
}


def _spelling_variants(abbreviations: Mapping[str, str]) -> list[tuple[str, str]]:
    return [
        (variant, standard)
        for standard, variants in abbreviations.items()
        for variant in variants.split()
    ]


def _regex_alternation(abbreviations: Mapping[str, str]) -> str:
    return "|".join([*abbreviations, *dict(_spelling_variants(abbreviations))])


# A unit is a designator followed by a single letter or a token containing a digit: "STE 200", "BLDG B", "# 4-A".
_UNIT_PATTERN = (
    rf"(?:{_regex_alternation(UNIT_TYPES)}) (?:[^ 0-9]*+[0-9][^ ]*+|[A-Z])(?![^ ])"
)

STREET_PARTS = (
    "house_number",
    "pre_direction",
    "street_name",
    "road_type",
    "post_direction",
    "after_street",
)
_STREET_PATTERN = (
    r"\A(?:([0-9]++(?:-[0-9]++)?+(?:-?[A-Z])?(?: [13]/[24])?) )?"
    # In "12 NORTH ST", "NORTH" is the street name rather than a predirectional.
    rf"(?:({_regex_alternation(DIRECTIONS)}) (?!(?:{_regex_alternation(ROAD_TYPES)})(?: (?:{_regex_alternation(DIRECTIONS)}))?(?:\z| {_UNIT_PATTERN})))?"
    r"(.+?)(?![^ ])"
    rf"(?: ({_regex_alternation(ROAD_TYPES)}))?"
    rf"(?: ({_regex_alternation(DIRECTIONS)}))?"
    rf"(?: ({_UNIT_PATTERN}.*+))?\z"
)


def normalize_address_line(line: Column | str) -> Column:
    """Uppercase an address line, collapse whitespace, and strip accents and punctuation other than ``#/&-``."""
    text = F.replace(remove_chars(unaccented(line), ".'"), F.lit("#"), F.lit(" # "))
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}#/&-]++", " "))


def parse_street(line: Column) -> Column:
    """Parse :func:`normalize_address_line` output into a :data:`STREET_PARTS` array, with ``''`` for missing parts."""
    line = F.regexp_replace(line, r"\A(?:P ?O|POST OFFICE) ?BOX\b", "PO BOX")
    return F.split(
        F.regexp_replace(normalize_units(line), _STREET_PATTERN, "$1,$2,$3,$4,$5,$6"),
        ",",
    )


def normalize_units(line: Column) -> Column:
    """Rewrite units in :func:`normalize_address_line` output: "2ND FLOOR" to "FL 2", "SUITE # 2" to "SUITE 2"."""
    line = F.regexp_replace(
        line, r"(?<![^ ])([0-9]++)(?:ST|ND|RD|TH) (?:FLOOR|FLR|FL)(?![^ ])", "FL $1"
    )
    return F.regexp_replace(
        line, rf"(?<![^ ])({_regex_alternation(UNIT_TYPES)}) #", "$1"
    )


def extract_units(line: Column | str) -> Column:
    """Extract and abbreviate the units in :func:`normalize_units` output, preserving order: ``BLDG B RM 12``."""
    matches = F.regexp_extract_all(line, F.lit(rf"(?<![^ ]){_UNIT_PATTERN}"), 0)
    units = F.array_join(matches, " ")
    for variant, standard in _spelling_variants(UNIT_TYPES):
        units = F.replace(units, F.lit(f"{variant} "), F.lit(f"{standard} "))
    return units


def remove_units(line: Column | str) -> Column:
    """Remove the units from :func:`normalize_units` output, leaving other text such as ``REAR DOOR``."""
    return F.trim(F.regexp_replace(line, rf"(?<![^ ]){_UNIT_PATTERN} ?", ""))


def abbreviate(word: Column, abbreviations: Mapping[str, str]) -> Column:
    """Look up the word's standard form in ``abbreviations``, falling back to the word itself."""
    pairs = ", ".join(
        f"'{variant}', '{standard}'"
        for variant, standard in _spelling_variants(abbreviations)
    )
    return F.coalesce(F.try_element_at(F.expr(f"map({pairs})"), word), word)
