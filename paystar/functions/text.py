"""Text clean-up rules for currencies and email addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLANKS = " \t\n\x0b\f\r"


def strip_blanks(text: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, carriage returns, new lines)."""
    return F.btrim(text, F.lit(_BLANKS))


def currency(code: Column) -> Column:
    """Currency code trimmed and upper-cased; empty text is NULL."""
    t = F.upper(F.trim(code))
    return F.when(t != F.lit(""), t)


def normalize_email(email: Column) -> Column:
    """Email trimmed of white space and lower-cased; empty text is NULL."""
    t = F.lower(strip_blanks(email))
    return F.when(t != F.lit(""), t)


def domain_of(normalized_email: Column) -> Column:
    """Text after the last '@', or NULL when there is no '@' or nothing after it."""
    d = F.substring_index(normalized_email, "@", -1)
    return F.when(normalized_email.contains("@") & (d != F.lit("")), d)
