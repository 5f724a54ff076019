"""Building the star tables from typed payment records.

``payments_fact`` has the grain payment x fee line x claim line, with the gift amount
repeated on each row. Records that share an id pair up: each record of an id group gives
one row per (fee line of the group or NULL) x (claim line of the group or NULL) x
(record of the group, for its gift). A NULL-id record gives one row with NULL amounts.

Plan: records with an id are gathered by it in one shuffle, and a window gives each of them the
payloads of its group. Then the lines are exploded in place. Records without an id stay where they
are, so they can't pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystar.functions.amounts import money_from_text
from paystar.functions.dates import created_day
from paystar.functions.payload import parse_payload
from paystar.operators.invoices import PAYLOAD, with_payload
from paystar.schemas import FACT_BUILD_ORDER, PAYMENTS_FACT, TIME_DIM, USER_DIM, TableSpec

_RECORD_FACT_COLUMNS = [c for c in FACT_BUILD_ORDER if c not in ("fee_amount", "claim_amount", "gift_amount")]


def _exploded(records: DataFrame, scope: list[str], fees: Column, claims: Column, gifts: Column) -> DataFrame:
    """One row per record, fee line or NULL, claim line or NULL, and gift."""
    return (
        records.select(*scope, *_RECORD_FACT_COLUMNS, claims.alias("_claims"), gifts.alias("_gifts"), F.explode_outer(fees).alias("_fee"))
        .select("*", F.explode_outer("_claims").alias("_claim"))
        .select("*", F.explode_outer("_gifts").alias("_gift"))
        .select(
            *scope,
            *_RECORD_FACT_COLUMNS,
            money_from_text(F.col("_fee.amount")).alias("fee_amount"),
            money_from_text(F.col("_claim.amount")).alias("claim_amount"),
            money_from_text(F.col("_gift")).alias("gift_amount"),
        )
    )


def _fact_alone(records: DataFrame, scope: list[str]) -> DataFrame:
    """Fact rows of records that pair with no other; one without an id has no amounts."""
    p = with_payload(records)
    own = lambda member: F.when(F.col("id").isNotNull(), F.col(f"{PAYLOAD}.{member}"))
    return _exploded(p, scope, own("fees_payments"), own("claims"), F.array(own("gifts.amount")))


def _fact_by_group(records: DataFrame, scope: list[str]) -> DataFrame:
    """Fact rows of records with an id, each paired with the lines of all records of its group."""
    group = F.collect_list(F.struct(F.col("invoices"))).over(Window.partitionBy(*scope, "id"))
    p = records.withColumn("_group", group).withColumn("_group", F.transform("_group", lambda r: parse_payload(r["invoices"])))
    lines = lambda member: F.flatten(F.transform("_group", lambda r: F.coalesce(r[member], F.array())))
    return _exploded(p, scope, lines("fees_payments"), lines("claims"), F.transform("_group", lambda r: r["gifts"]["amount"]))


def payments_fact_build(
    records: DataFrame,
    scope: list[str] | None = None,
    assume_unique_id: bool = False,
) -> DataFrame:
    """The fact in build order with the record's 32-bit types (see module docstring).

    ``scope`` names columns that bound the pairing of records sharing an id, e.g. a
    log file or a load day, so that a batch is built as if loaded alone.
    ``assume_unique_id`` says that no two records share an id, which saves the shuffle.
    """
    scope = scope or []
    p = records.drop(PAYLOAD) if PAYLOAD in records.columns else records
    if assume_unique_id:
        out = _fact_alone(p, scope)
    else:
        out = _fact_by_group(p.where(F.col("id").isNotNull()), scope).unionByName(_fact_alone(p.where(F.col("id").isNull()), scope))
    return out.select(*scope, *FACT_BUILD_ORDER)


def conform_to_table(df: DataFrame, spec: TableSpec, keep: list[str] | None = None) -> DataFrame:
    """Stored column order and types. Values never change: a value that does not fit its
    stored integer type fails the job instead of wrapping or turning NULL."""
    cols = []
    for name, dtype in spec.columns:
        c = F.col(name)
        if dtype.typeName() in ("short", "integer"):
            lo, hi = (-(2**15), 2**15 - 1) if dtype.typeName() == "short" else (-(2**31), 2**31 - 1)
            ok = c.isNull() | c.between(F.lit(lo), F.lit(hi))
            c = F.when(ok, c.cast(dtype)).otherwise(
                F.raise_error(F.concat(F.lit(f"{spec.name}.{name} does not fit {dtype.simpleString()}: "),
                                       c.cast("string")))
            )
        else:
            c = c.cast(dtype)
        cols.append(c.alias(name))
    return df.select(*(keep or []), *cols)


def payments_fact(records: DataFrame, scope: list[str] | None = None, **kw) -> DataFrame:
    """The fact in stored column order and types."""
    scope = scope or []
    return conform_to_table(payments_fact_build(records, scope, **kw), PAYMENTS_FACT, keep=scope)


def user_dim_build(records: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """Student, payer, payer email and creation text of every record, unchanged."""
    return records.select(*(scope or []), "user_id", "payment_user_id", "payment_email", "created")


def user_dim(records: DataFrame, scope: list[str] | None = None) -> DataFrame:
    return conform_to_table(user_dim_build(records, scope), USER_DIM, keep=scope or [])


def time_dim_build(records: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """Calendar date, month, year and quarter of each record's creation text."""
    day = created_day(F.col("created"))
    return records.select(
        *(scope or []),
        day.alias("day"),
        F.month(day).alias("month"),
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        "created",
    )


def time_dim(records: DataFrame, scope: list[str] | None = None) -> DataFrame:
    return conform_to_table(time_dim_build(records, scope), TIME_DIM, keep=scope or [])


# Reference SQL (DuckDB, over a view named payment_records) for the two projections.
USER_DIM_SQL = """
SELECT CAST(user_id AS BIGINT) AS user_id, CAST(payment_user_id AS BIGINT) AS payment_user_id,
       payment_email, created FROM payment_records"""

TIME_DIM_SQL = """
SELECT day, CAST(month(day) AS SMALLINT) AS month, CAST(year(day) AS INT) AS year,
       CAST(quarter(day) AS SMALLINT) AS quarter, created
FROM (SELECT CASE WHEN regexp_matches(trim(created), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?$')
                  THEN try_cast(substr(trim(created), 1, 10) AS DATE) END AS day, created
      FROM payment_records)"""
