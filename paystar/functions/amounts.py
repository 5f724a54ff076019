"""Money held as text in payloads.

Line amounts are narrowed to a 32-bit float and then widened to DOUBLE, so ``995.96``
becomes ``995.9600219726562`` and two amounts that differ only beyond float precision
compare equal. Text that is not a plain decimal number is NULL rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paystar.functions.text import strip_blanks

# A plain decimal number: optional sign, digits with an optional fraction, and an
# optional float/double suffix. Thousands separators and words do not match.
_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)[fFdD]?$"
_DECIMAL_NO_SUFFIX = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def money_from_text(text: Column) -> Column:
    """Amount text -> 32-bit float -> DOUBLE, or NULL when it is no decimal number."""
    t = strip_blanks(text)
    return F.when(t.rlike(_DECIMAL), t.try_cast("float")).cast("double")


def amount_from_text(text: Column) -> Column:
    """Amount text as written, without narrowing; NULL for the same text as in ``money_from_text``."""
    t = strip_blanks(text)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def decimal_text_to_double(text: Column) -> Column:
    """Amount text read directly as DOUBLE, or NULL when it is no decimal number."""
    t = strip_blanks(text)
    return F.when(t.rlike(_DECIMAL_NO_SUFFIX), t.try_cast("double"))


def narrow_to_float(value: Column) -> Column:
    """A DOUBLE column passed through a 32-bit float, as the record schema stores it."""
    return value.cast("float").cast("double")
