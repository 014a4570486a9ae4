"""Column expressions for ZIP codes and county FIPS codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from careatlas.functions.text import empty_to_null, remove_chars


def first_five(postal_code: Column | str) -> Column:
    """Return the raw ZIP: the first five characters of a postal code, or null if it is empty."""
    return empty_to_null(F.substring(postal_code, 1, 5))


def standard_zip(postal_code: Column | str) -> Column:
    """Normalize a postal code to a five-digit ZIP, removing dashes and spaces and restoring leading zeros.

    Up to five digits are treated as a ZIP, six to nine as a ZIP+4. Anything else returns null.
    """
    digits = remove_chars(postal_code, " -")
    padded = F.lpad(digits, F.when(F.length(digits) <= 5, 5).otherwise(9), "0")
    return F.when(digits.rlike(r"\A[0-9]{1,9}\z"), F.substring(padded, 1, 5))


def restored_code(code: Column | str) -> Column:
    """Restore the leading zeros of a five-digit code that a spreadsheet stored as a number; null if invalid."""
    digits = F.trim(code)
    return F.when(digits.rlike(r"\A[0-9]{1,5}\z"), F.lpad(digits, 5, "0"))


def zero_padded(code: Column | str) -> Column:
    """Zero-pad a code to five characters. Unlike ``lpad``, this does not truncate longer values."""
    return F.lpad(code, F.greatest(F.length(code), F.lit(5)), "0")


def county_fips(
    state: Column | str = "state", county: Column | str = "county"
) -> Column:
    """Concatenate the census state and county codes into a FIPS code. A null part is treated as empty."""
    return F.concat_ws("", state, county)
