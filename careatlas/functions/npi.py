"""National Provider Identifier (NPI) validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from careatlas.functions.text import quoted

# The Luhn check digit is computed over the issuer prefix 80840 and the NPI. The prefix always contributes 24.
LUHN_PREFIX_SUM = 24

# Luhn contribution of each digit pair from 00 to 99: the digit sum of twice the first digit, plus the second.
LUHN_PAIR_SUMS = [
    sum(divmod(2 * first, 10)) + second for first in range(10) for second in range(10)
]


def npi_defect(name: str = "npi") -> Column:
    """Return the validation error: ``bad_format`` (not ten ASCII digits), ``bad_check_digit``, or null if valid."""
    npi = quoted(name)
    pair_sums_sql = ", ".join(map(str, LUHN_PAIR_SUMS))
    pair_exprs = (
        f"array({pair_sums_sql})[int(substring({npi}, {start}, 2))]"
        for start in range(1, 10, 2)
    )
    luhn_sum = LUHN_PREFIX_SUM + F.expr(" + ".join(pair_exprs))
    return F.when(~F.col(npi).rlike(r"\A[0-9]{10}\z"), "bad_format").when(
        luhn_sum % 10 != 0, "bad_check_digit"
    )
