"""Unpacking the invoice payload into fee, claim and gift lines.

All functions take records that carry the payload text in ``invoices`` and an ``id``;
``keys`` names the columns that travel with each line (by default just ``id``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.functions.amounts import money_from_text
from paystar.functions.payload import array_size, parse_payload

PAYLOAD = "_payload"


def with_payload(records: DataFrame) -> DataFrame:
    """Add the parsed payload struct as a column (one ``from_json`` per record)."""
    if PAYLOAD in records.columns:
        return records
    return records.withColumn(PAYLOAD, parse_payload(F.col("invoices")))


def parse_invoices(records: DataFrame) -> DataFrame:
    """Per record: fee and claim counts (NULL when absent) and the gift's two texts."""
    p = with_payload(records)
    return p.select(
        F.col("id").cast("bigint").alias("id"),
        array_size(F.col(f"{PAYLOAD}.fees_payments")).alias("n_fees"),
        array_size(F.col(f"{PAYLOAD}.claims")).alias("n_claims"),
        F.col(f"{PAYLOAD}.gifts.gift_id").alias("gift_id"),
        F.col(f"{PAYLOAD}.gifts.amount").alias("gift_amount"),
    )


def fee_lines(records: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per fees_payments element: keys, fee_id as written, fee_amount as money."""
    keys = keys or ["id"]
    p = with_payload(records)
    return (
        p.select(*keys, F.inline(F.col(f"{PAYLOAD}.fees_payments")))
        .select(*keys, F.col("fee_id"), money_from_text(F.col("amount")).alias("fee_amount"))
    )


def claim_lines(records: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per claims element, claims without an amount included."""
    keys = keys or ["id"]
    p = with_payload(records)
    return (
        p.select(*keys, F.inline(F.col(f"{PAYLOAD}.claims")))
        .select(*keys, F.col("claim_id"), money_from_text(F.col("amount")).alias("claim_amount"))
    )


def gift_amounts(records: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Exactly one row per record: its gift amount, NULL when it has none."""
    keys = keys or ["id"]
    p = with_payload(records)
    return p.select(*keys, money_from_text(F.col(f"{PAYLOAD}.gifts.amount")).alias("gift_amount"))


def _typed_line(kind: str, entity, amount):
    return F.struct(F.lit(kind).alias("type"), entity.alias("entity_id"), amount.alias("amount"))


def invoice_lines(records: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """Complete fee, claim and gift lines of records with an id, duplicates kept.

    One scan and one generator: the three kinds of line are built as arrays of
    (type, entity_id, amount), concatenated and inlined. Amounts are converted and incomplete lines dropped
    after that, where Spark compiles the expressions.
    A gift's entity_id is the payment id as decimal text.
    """
    scope = scope or []
    p = with_payload(records).where(F.col("id").isNotNull())
    fees = F.transform(
        F.coalesce(F.col(f"{PAYLOAD}.fees_payments"), F.array()),
        lambda e: _typed_line("fee_payment", e["fee_id"], e["amount"]),
    )
    claims = F.transform(
        F.coalesce(F.col(f"{PAYLOAD}.claims"), F.array()),
        lambda e: _typed_line("claim", e["claim_id"], e["amount"]),
    )
    gift = F.array(_typed_line("gift", F.col("id").cast("bigint").cast("string"), F.col(f"{PAYLOAD}.gifts.amount")))
    lines = p.select(*scope, F.col("id").cast("bigint").alias("id"), F.inline(F.concat(fees, claims, gift)))
    return lines.withColumn("amount", money_from_text(F.col("amount"))).where("entity_id is not null and amount is not null")


def invoice_dim(records: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """Distinct typed lines within one load (within each ``scope`` group when given)."""
    scope = scope or []
    return invoice_lines(records, scope).distinct()
