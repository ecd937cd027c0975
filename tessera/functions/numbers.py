"""Column expressions that read numbers stored as text and divide safely.

Report tables keep some counts as text (``'12'``, ``' 12'``, ``'12.0'``, ``''``).  Three
readings are used:

* ``int32_text``: a strict whole-number reading.  After trimming spaces the text must
  be an optional sign and digits that fit in 32 bits; anything else is NULL.  Sums of
  these values are taken in 64 bits.
* ``int64_text``: the same in 64 bits, with a decimal part of zeros allowed.
* ``number_text``: a lenient numeric reading.  Surrounding spaces are ignored and
  decimals are allowed; blank or non-numeric text is NULL.

All also accept columns that already hold numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
WHOLE_DECIMAL = r"^([+-]?[0-9]+)(?:\.0*)?\z"
DECIMAL_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int32_text(c: Column | str) -> Column:
    """Strict 32-bit integer reading of text; NULL for blank, decimal or oversized text."""
    trimmed = F.trim(_col(c).cast("string"))
    return F.when(trimmed.rlike(WHOLE_NUMBER), trimmed.try_cast("int"))


def int64_text(c: Column | str) -> Column:
    """64-bit integer reading of text that may write whole numbers as decimals ('12.0' is 12)."""
    digits = F.regexp_extract(F.trim(_col(c).cast("string")), WHOLE_DECIMAL, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def not_nan(c: Column | str) -> Column:
    """The number, or NULL where it is not one."""
    return F.nanvl(_col(c).cast("double"), F.lit(None).cast("double"))


def number_text(c: Column | str, dtype: str = "double") -> Column:
    """Lenient numeric reading of text (spaces ignored, decimals allowed); NULL if not a number."""
    trimmed = F.trim(_col(c).cast("string"))
    return F.when(trimmed.rlike(DECIMAL_NUMBER), trimmed.try_cast(dtype))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double; NULL when either side is NULL or the divisor is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
