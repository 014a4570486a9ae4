"""Ten synthetic providers that cover every branch of the summary, with taxonomy and geography lookup data."""

from __future__ import annotations

from careatlas.functions.provider import FACILITY_LABEL, PERSON_LABEL
from tests.support import make_provider


def _address(
    line_1: str | None,
    line_2: str | None,
    city: str | None,
    state: str,
    postal: str | None,
) -> dict:
    return {
        "line_1": line_1,
        "line_2": line_2,
        "city": city,
        "state": state,
        "postal": postal,
    }


_FIR_STREET = _address("4 FIR ST", None, "AGAWAM", "MA", "01001")
_DR_LEE = {"prefix": "DR.", "first": "ANN", "last": "LEE", "credential": "MD"}
_JO_ROE = {
    "first": "JO",
    "middle": "Q",
    "last": "ROE",
    "suffix": "JR.",
    "credential": "DO",
}
_FAMILY = [("Y", "T1")]
_THIRD_SLOT = [("N", None), ("N", None), ("Y", "T3")]

PROVIDERS = [
    make_provider(
        "1001",
        [("N", "T1"), ("Y", "T2")],
        kind="1",
        **_DR_LEE,
        **_address("1 MAIN ST ", None, "AGAWAM", "MA", "010019999"),
    ),
    make_provider(
        "1002",
        _FAMILY,
        kind="2",
        org="ACME CLINIC",
        **_address("2 ELM ST", "STE 2", "CAMBRIDGE", "MA", "02139"),
    ),
    make_provider(
        "1003",
        [*_FAMILY, ("Y", "T2")],
        kind="1",
        last="OSEI",
        **_address("3 OAK ST", None, "NOWHERE", "ZZ", "99999"),
    ),
    make_provider("1004", [("N", "T1")], kind="1", last="NO SWITCH", **_FIR_STREET),
    make_provider(
        "1005", [("Y", None), ("Y", "T2")], kind="1", last="NO CODE", **_FIR_STREET
    ),
    make_provider("1006", [("Y", "T9")], kind="1", last="UNKNOWN CODE", **_FIR_STREET),
    make_provider(
        "1007",
        _THIRD_SLOT,
        kind="2",
        org="NO ADDRESS INC",
        **_address(None, "STE 7", "AGAWAM", "MA", "01001-1234"),
    ),
    make_provider(
        "1008",
        [("Y", "T2")],
        middle="ONLYMID",
        prefix="MR.",
        **_address("8 ASH ST", None, None, "MA", "02139"),
    ),
    make_provider(
        "1009",
        _FAMILY,
        kind="3",
        org="NO ZIP LLC",
        last="X",
        **_address("9 ASH ST", None, "BOSTON", "MA", None),
    ),
    make_provider(
        "1010",
        _FAMILY,
        kind="1",
        **_JO_ROE,
        **_address("10 YEW ST", None, "SOUTHTOWN", "AL", "30000"),
    ),
]

T1 = ("T1", "Allopathic", "Family Medicine", None)
T2 = ("T2", "Allopathic", "Internal Medicine", "Cardiology")
T3 = ("T3", "Hospitals", "General Acute Care", None)


def _records(column_names: str, *rows: tuple) -> list[dict]:
    return [dict(zip(column_names.split(), row)) for row in rows]


LOOKUPS = {
    "taxonomy_codes": _records(
        "code grouping classification specialization", T1, T2, T3
    ),
    "county_census": _records(
        "b01001_001e state county",
        ("9000", "25", "013"),
        ("58761", "25", "015"),
        ("1600000", "25", "017"),
        (None, "25", "021"),
        ("100000", "01", "005"),
    ),
    "zip_county": _records(
        "zip county",
        ("01001", "25013"),
        ("01001", "25015"),
        ("02139", "25017"),
        ("02139", "25013"),
        ("30000", "13999"),
    ),
    "county_names": _records(
        "fipscounty countyname_fips",
        ("25013", "Hampden"),
        ("25015", "Hampshire"),
        ("25017", "Middlesex"),
        ("25021", "Norfolk"),
        ("01005", "Barbour"),
    ),
}

EXPECTED_SUMMARY = [
    (
        "1001",
        PERSON_LABEL,
        "DR. ANN  LEE  MD",
        "1 MAIN ST, AGAWAM, MA 010019999",
        *T2,
        "01001",
    ),
    (
        "1002",
        FACILITY_LABEL,
        "ACME CLINIC",
        "2 ELM ST STE 2, CAMBRIDGE, MA 02139",
        *T1,
        "02139",
    ),
    ("1003", PERSON_LABEL, "OSEI", "3 OAK ST, NOWHERE, ZZ 99999", *T1, "99999"),
    ("1007", FACILITY_LABEL, "NO ADDRESS INC", None, *T3, "01001"),
    ("1008", None, None, "8 ASH ST, , MA 02139", *T2, "02139"),
    ("1009", None, "NO ZIP LLC", "9 ASH ST, BOSTON, MA", *T1, None),
    (
        "1010",
        PERSON_LABEL,
        "JO Q ROE JR. DO",
        "10 YEW ST, SOUTHTOWN, AL 30000",
        *T1,
        "30000",
    ),
]
COUNTY_BY_NPI = {
    "1001": "Hampshire",
    "1002": "Middlesex",
    "1007": "Hampshire",
    "1008": "Middlesex",
}
EXPECTED_COUNTY_SUMMARY = [
    (*row, COUNTY_BY_NPI[row[0]]) for row in EXPECTED_SUMMARY if row[0] in COUNTY_BY_NPI
]
