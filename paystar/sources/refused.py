"""What multi-line JSON logs hold that can't be loaded, as it was written, to send back to the log writers."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paystar.session import ship_package
from paystar.sources.json_records import mistyped_fields
from paystar.sources.log_files import parse_body

_TOKEN = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"|[\[\]{},]', re.DOTALL)


def element_texts(body: str, positions: list[int]) -> list[str]:
    """The elements of a well-formed JSON array at these positions (from 1, ascending), exactly as they stand in the text."""
    wanted, found = set(positions), []
    depth = start = position = 0
    for token in _TOKEN.finditer(body):
        sign = token[0]
        if sign in ("[", "{"):
            depth += 1
            if depth == 1:
                start = token.end()
        elif sign in ("]", "}"):
            depth -= 1
        if depth == 0 or (depth == 1 and sign == ","):
            position += 1
            if position in wanted:
                found.append(body[start : token.start()].strip(" \t\r\n"))
            start = token.end()
        if depth == 0 or len(found) == len(wanted):
            break
    return found


@F.pandas_udf(T.ArrayType(T.StringType()))
def _texts_at(body: pd.Series, positions: pd.Series) -> pd.Series:
    return pd.Series([None if b is None else element_texts(b, list(p)) for b, p in zip(body, positions)])


def refused_log_records(files: DataFrame) -> DataFrame:
    """(log_file, position, reason, bad_fields, text, received_at): one row per refused file or array element.

    A body that isn't one well-formed JSON array is refused whole, as 'malformed' and without a position. In other bodies,
    an element is refused as 'not_object' or, where fields have the wrong JSON type, as 'type_mismatch' with their names in ``bad_fields``.
    Only bodies with a refused element leave the JVM.
    """
    ship_package(files.sparkSession)
    elements, readable = parse_body(F.col("body"))

    def judge(element, index):
        is_object = F.coalesce(F.schema_of_variant(element).startswith("OBJECT"), F.lit(False))
        bad = F.when(is_object, mistyped_fields(element))
        return F.struct((index + 1).cast("bigint").alias("position"), bad.alias("bad"))

    parsed = files.select("log_file", "received_at", "body", elements.alias("elements"), readable.alias("readable"))
    judged = parsed.select("log_file", "received_at", "body", "readable", F.filter(
        F.transform("elements", judge), lambda e: e["bad"].isNull() | (F.size(e["bad"]) > 0)).alias("refused"))
    texts = _texts_at(F.when(F.size("refused") > 0, F.col("body")), F.col("refused.position"))
    in_arrays = judged.where("readable").select("log_file", "received_at", F.inline(F.arrays_zip("refused", texts.alias("text")))).select(
        "log_file", "refused.position", F.when(F.col("refused.bad").isNull(), "not_object").otherwise("type_mismatch").alias("reason"),
        F.array_join("refused.bad", ",").alias("bad_fields"), "text", "received_at")
    whole = files.where(~readable).select(
        "log_file", F.lit(None).cast("bigint").alias("position"), F.lit("malformed").alias("reason"),
        F.lit(None).cast("string").alias("bad_fields"), F.col("body").alias("text"), "received_at")
    return in_arrays.union(whole)
