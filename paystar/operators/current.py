"""Choosing one version of each payment id.

Records of one id can be re-delivered or corrected. ``current_payments`` keeps the newest
version (greatest logged_at, then log_file, then the row's columns in table order, NULL
lowest); ``first_arrivals`` keeps the oldest (least by the same order, NULL lowest).

Both are a row_number window with an ``rn = 1`` filter, which Spark plans with a partial
per-partition group limit before the shuffle on id, so only candidate rows move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystar.schemas import RAW_RECORD_COLUMNS


def version_columns(df: DataFrame) -> list[str]:
    """The columns that put the records of one id in order, the most important first."""
    first = ["logged_at", "log_file"]
    return first + [c for c in RAW_RECORD_COLUMNS if c in df.columns and c not in first] + [
        c for c in df.columns if c not in RAW_RECORD_COLUMNS
    ]


def _pick_one(records: DataFrame, newest: bool, keys: list[str]) -> DataFrame:
    order = [
        F.col(c).desc_nulls_last() if newest else F.col(c).asc_nulls_first()
        for c in version_columns(records)
    ]
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        records.where(F.col("id").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def current_payments(records: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Newest record per non-NULL id; rows with NULL id are dropped."""
    return _pick_one(records, newest=True, keys=keys or ["id"])


def first_arrivals(records: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Oldest record per non-NULL id; rows with NULL id are dropped."""
    return _pick_one(records, newest=False, keys=keys or ["id"])


# Reference SQL (DuckDB, over a view named payment_records): the newest record per id.
CURRENT_PAYMENTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY
    logged_at DESC NULLS LAST, log_file DESC NULLS LAST, id DESC NULLS LAST,
    total_amount DESC NULLS LAST, status DESC NULLS LAST, invoices DESC NULLS LAST,
    types DESC NULLS LAST, meta_data DESC NULLS LAST, types_status DESC NULLS LAST,
    payment_type_id DESC NULLS LAST, user_id DESC NULLS LAST, payment_user_id DESC NULLS LAST,
    payment_email DESC NULLS LAST, school_id DESC NULLS LAST, semester_id DESC NULLS LAST,
    payment_order_id DESC NULLS LAST, currency_code DESC NULLS LAST, created DESC NULLS LAST) AS rn
  FROM payment_records WHERE id IS NOT NULL)
WHERE rn = 1
"""
