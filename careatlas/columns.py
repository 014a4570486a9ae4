"""Normalized registry column names and the short aliases used in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NPI = "npi"
ENTITY_TYPE_CODE = "entity_type_code"
REPLACEMENT_NPI = "replacement_npi"
LEGAL_NAME = "provider_organization_name__legal_business_name_"
LAST_NAME = "provider_last_name__legal_name_"
FIRST_NAME = "provider_first_name"
MIDDLE_NAME = "provider_middle_name"
NAME_PREFIX = "provider_name_prefix_text"
NAME_SUFFIX = "provider_name_suffix_text"
CREDENTIAL = "provider_credential_text"
OTHER_NAME = "provider_other_organization_name"
MAILING_POSTAL_CODE = "provider_business_mailing_address_postal_code"
ADDRESS_LINE_1 = "provider_first_line_business_practice_location_address"
ADDRESS_LINE_2 = "provider_second_line_business_practice_location_address"
CITY = "provider_business_practice_location_address_city_name"
STATE = "provider_business_practice_location_address_state_name"
POSTAL_CODE = "provider_business_practice_location_address_postal_code"
PHONE = "provider_business_practice_location_address_telephone_number"
ENUMERATION_DATE = "provider_enumeration_date"
LAST_UPDATE_DATE = "last_update_date"

# A provider lists up to fifteen specialties. Each slot has a taxonomy code and a switch marking the primary one.
TAXONOMY_SLOTS = range(1, 16)
TAXONOMY_CODE_COLUMNS = {
    slot: f"healthcare_provider_taxonomy_code_{slot}" for slot in TAXONOMY_SLOTS
}
PRIMARY_SWITCH_COLUMNS = {
    slot: f"healthcare_provider_primary_taxonomy_switch_{slot}"
    for slot in TAXONOMY_SLOTS
}
SLOT_COLUMNS = tuple(
    name
    for slot in TAXONOMY_SLOTS
    for name in (TAXONOMY_CODE_COLUMNS[slot], PRIMARY_SWITCH_COLUMNS[slot])
)

PERSON_NAME_PARTS = (
    NAME_PREFIX,
    FIRST_NAME,
    MIDDLE_NAME,
    LAST_NAME,
    NAME_SUFFIX,
    CREDENTIAL,
)
ADDRESS_PARTS = (ADDRESS_LINE_1, ADDRESS_LINE_2, CITY, STATE, POSTAL_CODE)

REGISTRY_COLUMNS = (
    NPI,
    ENTITY_TYPE_CODE,
    REPLACEMENT_NPI,
    LEGAL_NAME,
    LAST_NAME,
    FIRST_NAME,
    MIDDLE_NAME,
    NAME_PREFIX,
    NAME_SUFFIX,
    CREDENTIAL,
    OTHER_NAME,
    MAILING_POSTAL_CODE,
    *ADDRESS_PARTS,
    PHONE,
    ENUMERATION_DATE,
    LAST_UPDATE_DATE,
    *SLOT_COLUMNS,
)

COLUMN_ALIASES = {
    "organization_name": LEGAL_NAME,
    "last_name": LAST_NAME,
    "credential": CREDENTIAL,
    "address_line_1": ADDRESS_LINE_1,
    "address_line_2": ADDRESS_LINE_2,
    "state": STATE,
    "postal_code": POSTAL_CODE,
    "code_1": TAXONOMY_CODE_COLUMNS[1],
    "switch_1": PRIMARY_SWITCH_COLUMNS[1],
}


def aliased_columns(*names: str) -> list[Column]:
    """Return columns to select by alias. Names not in ``COLUMN_ALIASES`` are selected as is."""
    return [
        (
            F.col(COLUMN_ALIASES[name]).alias(name)
            if name in COLUMN_ALIASES
            else F.col(name)
        )
        for name in names
    ]
