"""The invoice payload: JSON text embedded in each payment record.

Parsing is permissive: NULL, empty, broken or non-object text yields a struct whose
members are all NULL; a member of the wrong JSON type is NULL while its siblings keep
their values; undeclared members are ignored. Leaves stay text (a bare JSON number keeps
its literal), and amounts are converted later by ``money_from_text``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paystar.schemas import PAYLOAD_SCHEMA


def complete_json(text: Column) -> Column:
    """The one JSON value that is the whole text, as a VARIANT; NULL for any other text.

    The parser stops after the first value. Inside an array with a second element, text that is
    cut short or goes on after its value no longer gives exactly two elements.
    """
    pair = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]"))), "$", "array<variant>")
    return F.when(F.size(pair) == 2, pair[0])


def is_json_object(text: Column) -> Column:
    """Whether the text is one complete JSON object; false for NULL."""
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    element = lambda i: F.try_variant_get(pair, f"$[{i}]", "variant")
    # a complete value that starts with a brace is an object
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{") & element(1).isNotNull() & element(2).isNull(), F.lit(False))


def parse_payload(text: Column, schema: T.StructType = PAYLOAD_SCHEMA) -> Column:
    """Parse payload text with the declared schema (fees, claims, gift)."""
    return F.from_json(F.when(is_json_object(text), text).otherwise(F.lit("{}")), schema, {"mode": "PERMISSIVE"})


def array_size(arr: Column) -> Column:
    """Element count of an array, NULL (not -1) when the array itself is NULL."""
    return F.when(arr.isNotNull(), F.size(arr))
