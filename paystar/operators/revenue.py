"""Revenue and volume reports over current payments.

Inputs are current payments (one version per id, see ``current.py``), so fan-out of fee
and claim lines never inflates a sum. "Paid" means status = 1. Currency is the
normalized code. Every aggregate is a hash aggregate with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystar.functions.dates import created_day, created_ts
from paystar.functions.text import currency

def _paid():
    """Paid means status = 1."""
    return F.col("status") == F.lit(1)


def _with_currency(df: DataFrame) -> DataFrame:
    return df.withColumn("currency", currency(F.col("currency_code")))


def revenue_by_school_semester(current: DataFrame) -> DataFrame:
    return (
        _with_currency(current).where(_paid())
        .groupBy("school_id", "semester_id", "currency")
        .agg(F.count(F.lit(1)).alias("n_payments"), F.sum("total_amount").alias("total_paid"))
    )


def daily_collections_by_currency(current: DataFrame) -> DataFrame:
    return (
        _with_currency(current).where(_paid())
        .withColumn("day", created_day(F.col("created")))
        .groupBy("day", "currency")
        .agg(F.count(F.lit(1)).alias("n_payments"), F.sum("total_amount").alias("total_paid"))
    )


def monthly_revenue_rollup(current: DataFrame) -> DataFrame:
    """ROLLUP(currency, year, month) with a level name per grouping set."""
    day = created_day(F.col("created"))
    g = (
        _with_currency(current).where(_paid())
        .select("currency", F.year(day).alias("year"), F.month(day).alias("month"), "total_amount")
        .rollup("currency", "year", "month")
        .agg(
            F.grouping_id().alias("_gid"),
            F.count(F.lit(1)).alias("n_payments"),
            F.sum("total_amount").alias("total_paid"),
        )
    )
    level = (
        F.when(F.col("_gid") == 0, "month").when(F.col("_gid") == 1, "year")
        .when(F.col("_gid") == 3, "currency").otherwise("all")
    )
    return g.select(level.alias("level"), "currency", "year", "month", "n_payments", "total_paid")


def quarterly_cube(current: DataFrame) -> DataFrame:
    """CUBE(year, quarter, currency, payment_type_id); grouping_id weights 8, 4, 2, 1.

    Payments are added up per finest group first, so that only those groups are multiplied by the cube.
    """
    keys = ["year", "quarter", "currency", "payment_type_id"]
    day = created_day(F.col("created"))
    finest = (
        _with_currency(current)
        .select(F.year(day).alias("year"), F.quarter(day).alias("quarter"), "currency",
                "payment_type_id", "status", "total_amount")
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(_paid()).alias("paid"),
             F.sum(F.when(_paid(), F.col("total_amount"))).alias("total"))
    )
    return (
        finest.cube(*keys)
        .agg(F.grouping_id().cast("int").alias("grouping_id"), F.sum("n").alias("n_payments"),
             F.sum("paid").alias("n_paid"), F.sum("total").alias("total_paid"))
        .select("grouping_id", *keys, "n_payments", "n_paid", "total_paid")
    )


def _top_n(df: DataFrame, part: str, order_value: str, tie: str, n: int) -> DataFrame:
    """Top n rows per ``part`` by ``order_value`` desc, ties on the smaller ``tie``.

    The input is already one row per (part, entity); the window's ``rank <= n`` filter
    is planned with a per-partition group limit before the shuffle.
    """
    w = Window.partitionBy(part).orderBy(F.col(order_value).desc(), F.col(tie).asc())
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def top_schools_by_revenue(current: DataFrame, n: int = 10) -> DataFrame:
    totals = (
        _with_currency(current).where(_paid())
        .where(F.col("school_id").isNotNull() & F.col("currency").isNotNull()
               & F.col("total_amount").isNotNull())
        .groupBy("currency", "school_id")
        .agg(F.sum("total_amount").alias("total_paid"), F.count(F.lit(1)).alias("n_payments"))
    )
    return _top_n(totals, "currency", "total_paid", "school_id", n).select(
        "currency", F.col("rank").cast("int"), "school_id", "total_paid", "n_payments")


def top_payers(current: DataFrame, n: int = 20) -> DataFrame:
    totals = (
        _with_currency(current).where(_paid())
        .where(F.col("payment_user_id").isNotNull() & F.col("currency").isNotNull()
               & F.col("total_amount").isNotNull())
        .groupBy("currency", "payment_user_id")
        .agg(
            F.sum("total_amount").alias("total_paid"),
            F.count(F.lit(1)).alias("n_payments"),
            F.count_distinct("user_id").alias("n_students"),
        )
    )
    return _top_n(totals, "currency", "total_paid", "payment_user_id", n).select(
        "currency", F.col("rank").cast("int"), "payment_user_id", "total_paid", "n_payments",
        "n_students")


def sponsor_payments(current: DataFrame) -> DataFrame:
    sponsored = F.col("payment_user_id").isNotNull() & F.col("user_id").isNotNull() & (
        F.col("payment_user_id") != F.col("user_id"))
    return (
        _with_currency(current).where(sponsored)
        .groupBy("payment_user_id", "currency")
        .agg(
            F.count_distinct("user_id").alias("n_students"),
            F.count(F.lit(1)).alias("n_payments"),
            F.count_if(_paid()).alias("n_paid"),
            F.sum(F.when(_paid(), F.col("total_amount"))).alias("total_paid"),
        )
    )


def fee_revenue_by_fee(invoice_dim: DataFrame, current: DataFrame) -> DataFrame:
    """Distinct complete fee lines joined to the current payment of their id."""
    pay = _with_currency(current).select(F.col("id").cast("bigint").alias("id"), "school_id", "currency")
    fees = invoice_dim.where(F.col("type") == "fee_payment").select("id", "entity_id", "amount")
    return (
        fees.join(pay, "id", "inner")
        .groupBy("school_id", "currency", F.col("entity_id").alias("fee_id"))
        .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("amount").alias("fee_total"))
    )


def claim_summary_by_school(claims_of_current: DataFrame) -> DataFrame:
    """Claim lines that carry their payment's school_id and currency."""
    return (
        claims_of_current.groupBy("school_id", "currency")
        .agg(
            F.count(F.lit(1)).alias("n_claims"),
            F.count_if(F.col("claim_amount").isNull()).alias("n_without_amount"),
            F.sum("claim_amount").alias("claimed_total"),
        )
    )


def gift_summary_by_school(current_with_gift: DataFrame) -> DataFrame:
    return (
        _with_currency(current_with_gift).where(_paid() & F.col("gift_amount").isNotNull())
        .groupBy("school_id", "currency")
        .agg(F.count(F.lit(1)).alias("n_gifts"), F.sum("gift_amount").alias("gift_total"))
    )


def payment_status_by_school(current: DataFrame) -> DataFrame:
    return current.groupBy("school_id", "status").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.count("total_amount").alias("n_with_amount"),
    )


def semester_calendar(current: DataFrame) -> DataFrame:
    day = created_day(F.col("created"))
    return (
        current.where(F.col("school_id").isNotNull() & F.col("semester_id").isNotNull())
        .withColumn("day", day)
        .groupBy("school_id", "semester_id")
        .agg(
            F.count(F.lit(1)).alias("n_payments"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count_if(F.col("day").isNull()).alias("n_undated"),
        )
    )


def hourly_payment_profile(current: DataFrame) -> DataFrame:
    ts = created_ts(F.col("created"))
    # weekday() is 0 = Monday .. 6 = Sunday
    weekday = F.weekday(F.col("ts")) + F.lit(1)
    return (
        current.withColumn("ts", ts).where(F.col("ts").isNotNull())
        .groupBy(weekday.cast("int").alias("weekday"), F.hour("ts").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n_payments"), F.count_if(_paid()).alias("n_paid"))
    )


def school_currency_conflicts(current: DataFrame) -> DataFrame:
    """Schools paid in two or more currencies: one row per (school, currency).

    The per-school distinct count is a second aggregate joined back on school_id.
    """
    per = (
        _with_currency(current)
        .where(F.col("school_id").isNotNull() & F.col("currency").isNotNull())
        .groupBy("school_id", "currency").agg(F.count(F.lit(1)).alias("n_payments"))
    )
    n_cur = per.groupBy("school_id").agg(F.count(F.lit(1)).alias("n_currencies"))
    return per.join(n_cur.where(F.col("n_currencies") >= 2), "school_id").select(
        "school_id", "currency", "n_payments", "n_currencies")


def semester_payer_retention(current: DataFrame) -> DataFrame:
    """Students paying at a school in a half-year, and those paying there again next term.

    Distinct (school, student, term) triples are joined to themselves shifted by one
    term: an equi-join on (school, student, next term), never a pairing of all rows.
    """
    day = created_day(F.col("created"))
    terms = (
        current.where(_paid() & F.col("user_id").isNotNull() & F.col("school_id").isNotNull())
        .select("school_id", "user_id", F.year(day).alias("term_year"),
                F.when(F.month(day) <= 6, 1).otherwise(2).alias("term_half"),
                day.alias("day"))
        .where(F.col("day").isNotNull())
        .select("school_id", "user_id", "term_year", "term_half")
        .distinct()
    )
    term_no = F.col("term_year") * 2 + F.col("term_half") - 1
    a = terms.withColumn("_next", term_no + 1)
    b = terms.select("school_id", "user_id", (term_no).alias("_next"), F.lit(True).alias("_back"))
    return (
        a.join(b, ["school_id", "user_id", "_next"], "left")
        .groupBy("school_id", "term_year", "term_half")
        .agg(F.count(F.lit(1)).alias("n_students"), F.count_if(F.col("_back")).alias("n_retained"))
        .select("school_id", F.col("term_year").cast("int"), F.col("term_half").cast("int"),
                "n_students", "n_retained")
    )


# Reference SQL (DuckDB) for the reports above, over the current payments.
_CURRENCY_SQL = "NULLIF(upper(trim(currency_code)), '')"
_DAY_SQL = ("CASE WHEN regexp_matches(trim(created), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?$') "
            "THEN try_cast(substr(trim(created), 1, 10) AS DATE) END")


def _with_current(body: str) -> str:
    from paystar.operators.current import CURRENT_PAYMENTS_SQL

    return f"WITH cur AS ({CURRENT_PAYMENTS_SQL}) {body}"


REVENUE_BY_SCHOOL_SEMESTER_SQL = _with_current(f"""
SELECT school_id, semester_id, {_CURRENCY_SQL} AS currency, count(*) AS n_payments,
       sum(total_amount) AS total_paid
FROM cur WHERE status = 1 GROUP BY ALL""")

DAILY_COLLECTIONS_BY_CURRENCY_SQL = _with_current(f"""
SELECT {_DAY_SQL} AS day, {_CURRENCY_SQL} AS currency, count(*) AS n_payments,
       sum(total_amount) AS total_paid
FROM cur WHERE status = 1 GROUP BY ALL""")

MONTHLY_REVENUE_ROLLUP_SQL = _with_current(f"""
SELECT CASE grouping(currency, year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year'
            WHEN 3 THEN 'currency' ELSE 'all' END AS level,
       currency, year, month, count(*) AS n_payments, sum(total_amount) AS total_paid
FROM (SELECT {_CURRENCY_SQL} AS currency, CAST(year({_DAY_SQL}) AS INT) AS year,
             CAST(month({_DAY_SQL}) AS INT) AS month, total_amount FROM cur WHERE status = 1)
GROUP BY ROLLUP (currency, year, month)""")

QUARTERLY_CUBE_SQL = _with_current(f"""
SELECT CAST(grouping(year, quarter, currency, payment_type_id) AS INT) AS grouping_id,
       year, quarter, currency, payment_type_id, count(*) AS n_payments,
       count(*) FILTER (WHERE status = 1) AS n_paid,
       sum(total_amount) FILTER (WHERE status = 1) AS total_paid
FROM (SELECT CAST(year({_DAY_SQL}) AS INT) AS year, CAST(quarter({_DAY_SQL}) AS INT) AS quarter,
             {_CURRENCY_SQL} AS currency, payment_type_id, status, total_amount FROM cur)
GROUP BY CUBE (year, quarter, currency, payment_type_id)""")

TOP_SCHOOLS_BY_REVENUE_SQL = _with_current(f"""
SELECT currency, CAST(rank AS INT) AS rank, school_id, total_paid, n_payments FROM (
  SELECT *, row_number() OVER (PARTITION BY currency ORDER BY total_paid DESC, school_id) AS rank
  FROM (SELECT {_CURRENCY_SQL} AS currency, school_id, sum(total_amount) AS total_paid,
               count(*) AS n_payments
        FROM cur WHERE status = 1 AND school_id IS NOT NULL AND total_amount IS NOT NULL
          AND {_CURRENCY_SQL} IS NOT NULL GROUP BY ALL))
WHERE rank <= 10""")

TOP_PAYERS_SQL = _with_current(f"""
SELECT currency, CAST(rank AS INT) AS rank, payment_user_id, total_paid, n_payments, n_students FROM (
  SELECT *, row_number() OVER (PARTITION BY currency ORDER BY total_paid DESC, payment_user_id) AS rank
  FROM (SELECT {_CURRENCY_SQL} AS currency, payment_user_id, sum(total_amount) AS total_paid,
               count(*) AS n_payments, count(DISTINCT user_id) AS n_students
        FROM cur WHERE status = 1 AND payment_user_id IS NOT NULL AND total_amount IS NOT NULL
          AND {_CURRENCY_SQL} IS NOT NULL GROUP BY ALL))
WHERE rank <= 20""")

SPONSOR_PAYMENTS_SQL = _with_current(f"""
SELECT payment_user_id, {_CURRENCY_SQL} AS currency, count(DISTINCT user_id) AS n_students,
       count(*) AS n_payments, count(*) FILTER (WHERE status = 1) AS n_paid,
       sum(total_amount) FILTER (WHERE status = 1) AS total_paid
FROM cur WHERE payment_user_id IS NOT NULL AND user_id IS NOT NULL AND payment_user_id <> user_id
GROUP BY ALL""")

PAYMENT_STATUS_BY_SCHOOL_SQL = _with_current("""
SELECT school_id, status, count(*) AS n_payments, count(total_amount) AS n_with_amount
FROM cur GROUP BY ALL""")

SEMESTER_CALENDAR_SQL = _with_current(f"""
SELECT school_id, semester_id, count(*) AS n_payments, min(day) AS first_day, max(day) AS last_day,
       count(*) FILTER (WHERE day IS NULL) AS n_undated
FROM (SELECT school_id, semester_id, {_DAY_SQL} AS day FROM cur
      WHERE school_id IS NOT NULL AND semester_id IS NOT NULL)
GROUP BY ALL""")

SCHOOL_CURRENCY_CONFLICTS_SQL = _with_current(f"""
SELECT school_id, currency, n_payments, n_currencies FROM (
  SELECT school_id, currency, n_payments, count(*) OVER (PARTITION BY school_id) AS n_currencies
  FROM (SELECT school_id, currency, count(*) AS n_payments
        FROM (SELECT school_id, {_CURRENCY_SQL} AS currency FROM cur)
        WHERE school_id IS NOT NULL AND currency IS NOT NULL GROUP BY ALL))
WHERE n_currencies >= 2""")

SEMESTER_PAYER_RETENTION_SQL = _with_current(f"""
SELECT * FROM (WITH t AS (SELECT DISTINCT school_id, user_id, CAST(year(day) AS INT) AS term_year,
                  CASE WHEN month(day) <= 6 THEN 1 ELSE 2 END AS term_half
           FROM (SELECT school_id, user_id, {_DAY_SQL} AS day FROM cur
                 WHERE status = 1 AND user_id IS NOT NULL AND school_id IS NOT NULL)
           WHERE day IS NOT NULL)
SELECT a.school_id, a.term_year, a.term_half, count(*) AS n_students,
       count(b.user_id) AS n_retained
FROM t a LEFT JOIN t b ON a.school_id = b.school_id AND a.user_id = b.user_id
  AND b.term_year * 2 + b.term_half = a.term_year * 2 + a.term_half + 1
GROUP BY ALL)""")


def _hourly_profile_sql() -> str:
    from paystar.operators.users import CREATED_TS_SQL

    return _with_current(f"""
SELECT CAST(isodow(ts) AS INT) AS weekday, CAST(hour(ts) AS INT) AS hour, count(*) AS n_payments,
       count(*) FILTER (WHERE status = 1) AS n_paid
FROM (SELECT status, {CREATED_TS_SQL} AS ts FROM cur) WHERE ts IS NOT NULL GROUP BY ALL""")


HOURLY_PAYMENT_PROFILE_SQL = _hourly_profile_sql()
