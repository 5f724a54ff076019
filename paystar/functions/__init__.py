"""Column functions: the text rules for money, dates, currencies, emails and payloads.

All are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from paystar.functions.amounts import decimal_text_to_double, money_from_text
from paystar.functions.dates import created_day, created_ts
from paystar.functions.payload import parse_payload
from paystar.functions.text import currency, domain_of, normalize_email, strip_blanks

__all__ = [
    "created_day",
    "created_ts",
    "currency",
    "decimal_text_to_double",
    "domain_of",
    "money_from_text",
    "normalize_email",
    "parse_payload",
    "strip_blanks",
]
