"""Column expressions for provider attributes: type, name, address, specialty and contact details.

Expressions that span many columns are built as SQL strings, so each needs only one JVM call.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from careatlas import columns as C
from careatlas.functions.postal import first_five
from careatlas.functions.text import as_integer, empty_to_null, folded

# Entity type codes and their display labels in the summary.
PERSON = 1
FACILITY = 2
PERSON_LABEL = "Provider (doctors, nurses, etc.)"
FACILITY_LABEL = "Facility (Hospitals, Urgent Care, Doctors Offices)"


def parse_entity_type() -> Column:
    """Parse the entity type code as an integer, so that ``01`` and `` 1 `` also match ``PERSON``."""
    code = F.col(C.ENTITY_TYPE_CODE)
    # Fast path: nearly every value is exactly "1" or "2", which needs no regex match.
    return (
        F.when(code == str(PERSON), PERSON)
        .when(code == str(FACILITY), FACILITY)
        .otherwise(as_integer(code))
    )


def provider_count_aggs() -> list[Column]:
    """Return aggregate expressions that count all ``providers`` and the ``persons`` and ``facilities`` among them."""
    type_code = parse_entity_type()
    return [
        F.count("*").alias("providers"),
        F.count_if(type_code == PERSON).alias("persons"),
        F.count_if(type_code == FACILITY).alias("facilities"),
    ]


def entity_type() -> Column:
    """Return the entity type label; null for anything other than a person or a facility."""
    type_code = parse_entity_type()
    return F.when(type_code == PERSON, PERSON_LABEL).when(
        type_code == FACILITY, FACILITY_LABEL
    )


def has_person_name() -> Column:
    """Return whether a first or last name is present. A title or credential alone does not count."""
    return F.concat_ws("", C.FIRST_NAME, C.LAST_NAME) != ""


def person_name() -> Column:
    """Build a person's full name. Missing inner parts keep their separator to preserve each part's position."""
    parts = ", ".join(f"coalesce({part}, '')" for part in C.PERSON_NAME_PARTS)
    return empty_to_null(
        F.when(has_person_name(), F.expr(f"trim(concat_ws(' ', {parts}))"))
    )


def entity_name(use_other_name: bool = False) -> Column:
    """Return the first non-empty of legal business name, other organization name (if enabled) and person name."""
    organization_cols = (
        (C.LEGAL_NAME, C.OTHER_NAME) if use_other_name else (C.LEGAL_NAME,)
    )
    return F.coalesce(*map(empty_to_null, organization_cols), person_name())


def name_source() -> Column:
    """Return the source of ``entity_name(use_other_name=True)``: ``legal``, ``other`` or ``person``."""
    return (
        F.when(F.col(C.LEGAL_NAME) != "", "legal")
        .when(F.col(C.OTHER_NAME) != "", "other")
        .when(has_person_name(), "person")
    )


def practice_address() -> Column:
    """Format the practice address as ``line1 line2, city, state postal``; null if line 1 is missing."""
    line_1, city, state, postal_code = (
        F.expr(f"coalesce(trim({part}), '')")
        for part in (C.ADDRESS_LINE_1, C.CITY, C.STATE, C.POSTAL_CODE)
    )
    street = F.concat_ws(" ", line_1, F.trim(empty_to_null(C.ADDRESS_LINE_2)))
    address = F.concat_ws(", ", street, city, F.concat_ws(" ", state, postal_code))
    return F.when(F.col(C.ADDRESS_LINE_1) != "", F.trim(address))


def practice_zip() -> Column:
    """Return the ZIP used to assign a provider to a county."""
    return first_five(C.POSTAL_CODE)


def practice_phone() -> Column:
    """Return the ten-digit practice phone number; null for invalid values and the all-zero placeholder."""
    digits = F.regexp_replace(C.PHONE, "[^0-9]+", "")
    return empty_to_null(F.regexp_extract(digits, r"\A(?!0{10})[0-9]{10}\z", 0))


def site_key() -> Column:
    """Build a practice site key from address line 1 and the ZIP; null if either is missing."""
    zip_code = practice_zip()
    # Append the ZIP length so that a short ZIP cannot make the street/ZIP boundary ambiguous.
    return F.concat(
        folded(C.ADDRESS_LINE_1), zip_code, F.length(zip_code).cast("string")
    )


def _from_primary_slot(expr_by_slot: dict[int, str]) -> Column:
    branches = " ".join(
        f"WHEN {C.PRIMARY_SWITCH_COLUMNS[slot]} THEN {expr}"
        for slot, expr in expr_by_slot.items()
    )
    return F.expr(f"CASE 'Y' {branches} END")


def primary_slot() -> Column:
    """Return the lowest slot number whose primary switch is exactly ``Y``."""
    return _from_primary_slot({slot: str(slot) for slot in C.TAXONOMY_SLOTS})


def primary_code() -> Column:
    """Return the primary slot's raw taxonomy code, with no fallback to a later ``Y`` slot if it is missing."""
    return _from_primary_slot(C.TAXONOMY_CODE_COLUMNS)


def specialty_codes() -> Column:
    """Return the non-empty taxonomy codes as an array in slot order."""
    return F.array_remove(slot_array("coalesce({code}, '')"), "")


def explode_specialty_slots() -> Column:
    """Unpivot the fifteen taxonomy slots into one ``(slot, taxonomy_code, primary_switch)`` row each."""
    stack_args = ", ".join(
        f"{slot}, {C.TAXONOMY_CODE_COLUMNS[slot]}, {C.PRIMARY_SWITCH_COLUMNS[slot]}"
        for slot in C.TAXONOMY_SLOTS
    )
    return F.expr(f"stack({len(C.TAXONOMY_SLOTS)}, {stack_args})").alias(
        "slot", "taxonomy_code", "primary_switch"
    )


def slot_array(template: str) -> Column:
    """Build an array from a SQL template, substituting each slot's columns for ``{code}`` and ``{switch}``."""
    elements = ", ".join(
        template.format(
            code=C.TAXONOMY_CODE_COLUMNS[slot], switch=C.PRIMARY_SWITCH_COLUMNS[slot]
        )
        for slot in C.TAXONOMY_SLOTS
    )
    return F.expr(f"array({elements})")
