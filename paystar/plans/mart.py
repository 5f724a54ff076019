"""An analysis mart of the payment log: payments, invoice lines, users and days.

The star tables repeat a payment for every pair of fee and claim, and a user for every record. Here each payment, line, user
and day is one row with a key of its own, so joins along these keys never multiply money.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paystar.functions.amounts import amount_from_text
from paystar.functions.dates import created_day
from paystar.functions.payload import parse_payload
from paystar.functions.text import currency
from paystar.operators.current import current_payments
from paystar.plans.warehouse import clustered, stage_dataset
from paystar.schemas import PAYLOAD_SCHEMA
from paystar.session import join_path

_NUMBER = T.StructType([T.StructField("number", T.StringType()), T.StructField("amount", T.StringType())])
_PAYLOAD = T.StructType([*PAYLOAD_SCHEMA.fields, T.StructField("invoice_numbers", T.ArrayType(_NUMBER))])

# table and column that refer to the key of another table
REFERENCES = [("payments", "user_id", "users", "user_id"), ("payments", "payment_user_id", "users", "user_id"),
              ("payments", "day", "days", "day"), ("lines", "payment_id", "payments", "id")]


class BrokenReference(ValueError):
    """A key repeats in its table, or a row refers to a key that isn't there."""


def payments_table(current: DataFrame) -> DataFrame:
    """One row per payment, with its clean currency and its day."""
    return current.select("id", "user_id", "payment_user_id", "school_id", "semester_id", "payment_type_id", "payment_order_id", "status",
                          currency(F.col("currency_code")).alias("currency"), created_day(F.col("created")).alias("day"), "total_amount")


def lines_table(current: DataFrame) -> DataFrame:
    """One row per fee, claim, gift and invoice number of a payment, repeated and incomplete ones included.

    ``line_id`` joins the payment's id, the kind and the line's place among those of its kind.
    """
    payload = parse_payload(F.col("invoices"), _PAYLOAD)

    def lines(kind: str, elements: Column, entity: str) -> Column:
        return F.transform(F.coalesce(elements, F.array()), lambda e, i: F.struct(
            F.lit(kind).alias("kind"), (i + 1).alias("place"), e[entity].alias("entity_id"), amount_from_text(e["amount"]).alias("amount")))

    p = F.col("_payload")
    gift = F.when(p["gifts"].isNotNull(), F.array(p["gifts"]))
    every = F.concat(lines("fee", p["fees_payments"], "fee_id"), lines("claim", p["claims"], "claim_id"), lines("gift", gift, "gift_id"),
                     lines("invoice_number", p["invoice_numbers"], "number"))
    found = current.select("id", payload.alias("_payload")).select(F.col("id").alias("payment_id"), F.inline(every))
    return found.select(F.concat_ws("-", "payment_id", "kind", "place").alias("line_id"), "payment_id", "kind", "place", "entity_id", "amount")


def users_table(current: DataFrame) -> DataFrame:
    """One row per user, with the number of payments made for and by them."""
    roles = F.inline(F.array(F.struct(F.col("user_id"), F.lit(1).alias("student"), F.lit(0).alias("payer")),
                             F.struct(F.col("payment_user_id").alias("user_id"), F.lit(0).alias("student"), F.lit(1).alias("payer"))))
    return current.select(roles).where("user_id is not null").groupBy("user_id").agg(
        F.sum("student").alias("n_as_student"), F.sum("payer").alias("n_as_payer"))


def days_table(payments: DataFrame) -> DataFrame:
    """One row per day on which a payment was created."""
    return payments.select("day").where("day is not null").distinct().select(
        "day", F.month("day").cast("smallint").alias("month"), F.year("day").alias("year"), F.quarter("day").cast("smallint").alias("quarter"))


def check_references(tables: dict[str, DataFrame]) -> None:
    """Fail unless every reference that isn't NULL finds exactly one row."""
    for table, key in {(to, key) for _, _, to, key in REFERENCES}:
        repeated = tables[table].groupBy(key).count().where("count > 1").first()
        if repeated:
            raise BrokenReference(f"{table} has {repeated['count']} rows with {key} {repeated[key]}")
    for table, column, to, key in REFERENCES:
        values = tables[table].select(F.col(column).alias(key)).where(F.col(key).isNotNull()).distinct()
        lost = values.join(tables[to], key, "left_anti").first()
        if lost:
            raise BrokenReference(f"{table}.{column} {lost[key]} isn't in {to}")


def build_mart(spark: SparkSession, records: DataFrame, root: str) -> dict[str, DataFrame]:
    """Write the mart's four tables under ``root`` from the newest record of each payment, check them and return them as stored."""
    newest = current_payments(records)
    current = stage_dataset(newest, join_path(root, "_stage"), "current_payments")
    tables = {"payments": stage_dataset(clustered(payments_table(current), ["id"]), root, "payments")}
    tables["lines"] = stage_dataset(clustered(lines_table(current), ["payment_id"]), root, "lines")
    tables["users"] = stage_dataset(users_table(current), root, "users")
    tables["days"] = stage_dataset(days_table(tables["payments"]), root, "days")
    check_references(tables)
    return tables


def payment_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per payment: its ids, status, calendar attributes and total, and what its lines of each kind add up to."""
    total = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("amount"))).alias(f"{kind}_total")
    kinds = ["fee", "claim", "gift", "invoice_number"]
    lines = tables["lines"].groupBy(F.col("payment_id").alias("id")).agg(F.count(F.lit(1)).alias("n_lines"), *map(total, kinds))
    joined = tables["payments"].join(lines, "id", "left").join(tables["days"], "day", "left")
    return joined.select("id", "user_id", "payment_user_id", "school_id", "semester_id", "currency", "status", "day", "year", "quarter", "total_amount",
                         F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"), *(F.coalesce(f"{k}_total", F.lit(0.0)).alias(f"{k}_total") for k in kinds))
