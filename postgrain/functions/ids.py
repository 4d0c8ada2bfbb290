"""Status ids.

Ids exceed 2^53, so they must never pass through a double.  A raw id is valid
when it is a number with an integral value in the signed 64-bit range, written
plainly or in exponent notation (``12``, ``12.0``, ``1.2e18``); it is then
rewritten as plain digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 19 integer digits (the 64-bit range) plus 19 fractional digits for the check.
_EXACT = "decimal(38,19)"
# A number in plain or exponent notation: sign, digits, fraction, exponent.
_NUMBER = r"^\s*[+-]?(\d*)(?:\.(\d*))?(?:[eE]([+-]?\d+))?\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fraction_digits(s: Column) -> Column:
    """Places after the decimal point of the number's last nonzero digit once
    the exponent is applied (0 for zero).  The number is integral exactly
    when this is 0 or less, which no rounding in a decimal cast can blur."""
    frac = F.regexp_extract(s, _NUMBER, 2)
    digits = F.concat(F.regexp_extract(s, _NUMBER, 1), frac)
    trailing_zeros = F.length(digits) - F.length(F.regexp_replace(digits, "0+$", ""))
    exp = F.coalesce(F.nullif(F.regexp_extract(s, _NUMBER, 3), F.lit("")).try_cast("int"), F.lit(0))
    return F.when(digits.rlike("^0*$"), F.lit(0)).otherwise(F.length(frac) - trailing_zeros - exp)


def valid_id(c: str | Column) -> Column:
    """The id rewritten as plain integer digits, or null when it is not valid.
    The decimal cast reads the value and checks the range; integrality is
    read from the digits of the text.  A zero mantissa is 0 whatever its
    exponent, which the cast cannot always hold.  Plain digit strings, nearly
    every id, take the first branch and skip the rest."""
    s = _col(c).cast("string")
    d = s.try_cast(_EXACT)
    digits = F.concat(F.regexp_extract(s, _NUMBER, 1), F.regexp_extract(s, _NUMBER, 2))
    zero = s.rlike(_NUMBER) & (F.length(digits) > 0) & digits.rlike("^0*$")
    plain = s.rlike(r"^[0-9]+$")
    return (F.when(plain, s.try_cast("bigint").cast("string"))
            .when(zero, F.lit("0"))
            .when((d == F.floor(d)) & (_fraction_digits(s) <= 0), d.try_cast("bigint").cast("string")))


def is_valid_id(c: str | Column) -> Column:
    return valid_id(c).isNotNull()
