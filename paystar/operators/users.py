"""Per-student and per-payer histories: running totals, email versions, sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystar.functions.dates import created_ts, wall_clock_micros
from paystar.functions.text import currency, domain_of, normalize_email

def _paid():
    """Paid means status = 1."""
    return F.col("status") == F.lit(1)


def user_payment_history(current: DataFrame) -> DataFrame:
    """Each student's paid payments per currency in time order, with a running total."""
    rows = (
        current.where(_paid() & F.col("user_id").isNotNull())
        .select("user_id", currency(F.col("currency_code")).alias("currency"),
                F.col("id").cast("bigint").alias("id"), created_ts(F.col("created")).alias("created_ts"),
                "total_amount")
        .where(F.col("created_ts").isNotNull())
    )
    w = Window.partitionBy("user_id", "currency").orderBy("created_ts", "id")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select(
        "user_id", "currency", "id", "created_ts",
        F.row_number().over(w).cast("int").alias("seq"),
        F.sum(F.coalesce(F.col("total_amount"), F.lit(0.0))).over(running).alias("running_paid"),
    )


def first_and_last_payment_per_user(current: DataFrame) -> DataFrame:
    ts = created_ts(F.col("created"))
    return (
        current.where(F.col("user_id").isNotNull())
        .withColumn("_ts", ts)
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n_payments"),
            F.count_distinct("school_id").alias("n_schools"),
            F.min("_ts").alias("first_created_ts"),
            F.max("_ts").alias("last_created_ts"),
            # the id at the earliest time, smallest id on ties
            F.min(F.when(F.col("_ts").isNotNull(), F.struct(F.col("_ts"), F.col("id")))).alias("_first"),
        )
        .select("user_id", "n_payments", "n_schools", "first_created_ts", "last_created_ts",
                F.col("_first.id").cast("bigint").alias("first_payment_id"))
    )


def _payer_emails(records: DataFrame) -> DataFrame:
    return (
        records.select("payment_user_id", "logged_at", "log_file",
                       normalize_email(F.col("payment_email")).alias("email"))
        .where(F.col("payment_user_id").isNotNull() & F.col("email").isNotNull())
    )


def _email_changes(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose email differs from the one before it within ``keys``."""
    before = F.lag("email").over(Window.partitionBy(*keys).orderBy("logged_at", "email"))
    return rows.withColumn("_before", before).where(~F.col("_before").eqNullSafe(F.col("email"))).drop("_before")


def payer_email_history(records: DataFrame) -> DataFrame:
    """A new version of a payer's email whenever the normalized address changes.

    Repeats are dropped within each payer's day first, in many tasks, and then across days.
    """
    rows = _payer_emails(records).withColumn("_day", F.to_date("logged_at"))
    changes = _email_changes(_email_changes(rows, ["payment_user_id", "_day"]), ["payment_user_id"])
    w = Window.partitionBy("payment_user_id").orderBy("logged_at", "email")
    return changes.select(
        "payment_user_id",
        F.row_number().over(w).cast("int").alias("version"),
        "email",
        F.col("logged_at").alias("valid_from"),
        F.lead("logged_at").over(w).alias("valid_to"),
    )


def latest_payer_email(records: DataFrame) -> DataFrame:
    """Each payer's most recently logged normalized email and how many they ever used.

    The pick is a row_number window whose ``rn = 1`` filter Spark turns into a partial
    group limit before the shuffle, so a payer with many rows sends one per partition.
    """
    rows = _payer_emails(records)
    w = Window.partitionBy("payment_user_id").orderBy(
        F.col("logged_at").desc(), F.col("log_file").desc(), F.col("email").asc())
    latest = (
        rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
        .select("payment_user_id", "email", F.col("logged_at").alias("last_logged_at"))
    )
    n_emails = rows.groupBy("payment_user_id").agg(F.count_distinct("email").alias("n_emails"))
    return latest.join(n_emails, "payment_user_id").select(
        "payment_user_id", "email", "last_logged_at", "n_emails")


def email_domain_counts(records: DataFrame) -> DataFrame:
    d = domain_of(normalize_email(F.col("payment_email")))
    return (
        records.select(d.alias("domain"), "payment_user_id")
        .where(F.col("domain").isNotNull())
        .groupBy("domain")
        .agg(F.count(F.lit(1)).alias("n_records"), F.count_distinct("payment_user_id").alias("n_payers"))
    )


def _joined_sessions(spans: DataFrame, keys: list[str], gap_minutes: int) -> DataFrame:
    """Merge spans (session_start, session_end, counts) that follow each other within the gap."""
    w = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    pause = wall_clock_micros(F.col("session_start") - F.lag("session_end").over(w))
    fresh = spans.withColumn("_new", F.coalesce(pause > gap_minutes * 60_000_000, F.lit(True)).cast("int"))
    numbered = fresh.withColumn("_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("n_payments").alias("n_payments"), F.sum("n_paid").alias("n_paid")).drop("_session")


def payment_sessions(current: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per payer: a new one where the gap to the previous payment exceeds the limit.

    Sessions are found within each payer's day first. What is left of a payer then is a few
    dozen rows a day, which are joined across midnight.
    """
    ts = created_ts(F.col("created"))
    paid = F.coalesce(F.col("status") == 1, F.lit(False)).cast("bigint")
    payments = current.select("payment_user_id", ts.alias("session_start"), ts.alias("session_end"), F.lit(1).cast("bigint").alias("n_payments"),
                              paid.alias("n_paid")).where(F.col("payment_user_id").isNotNull() & F.col("session_start").isNotNull())
    by_day = _joined_sessions(payments.withColumn("_day", F.to_date("session_start")), ["payment_user_id", "_day"], gap_minutes)
    return _joined_sessions(by_day, ["payment_user_id"], gap_minutes).select(
        "payment_user_id", "session_start", "session_end", "n_payments", "n_paid")


# Reference SQL (DuckDB, over a view named payment_records).
_EMAIL_SQL = "NULLIF(lower(trim(payment_email)), '')"

EMAIL_DOMAIN_COUNTS_SQL = f"""
SELECT domain, count(*) AS n_records, count(DISTINCT payment_user_id) AS n_payers FROM (
  SELECT CASE WHEN contains({_EMAIL_SQL}, '@') AND split_part({_EMAIL_SQL}, '@', -1) <> ''
              THEN split_part({_EMAIL_SQL}, '@', -1) END AS domain, payment_user_id
  FROM payment_records) WHERE domain IS NOT NULL GROUP BY domain"""

LATEST_PAYER_EMAIL_SQL = f"""
WITH e AS (SELECT payment_user_id, logged_at, log_file, {_EMAIL_SQL} AS email FROM payment_records
           WHERE payment_user_id IS NOT NULL AND {_EMAIL_SQL} IS NOT NULL)
SELECT payment_user_id, email, logged_at AS last_logged_at, n_emails FROM (
  SELECT *, row_number() OVER (PARTITION BY payment_user_id
                               ORDER BY logged_at DESC, log_file DESC, email) AS rn,
         count(DISTINCT email) OVER (PARTITION BY payment_user_id) AS n_emails FROM e)
WHERE rn = 1"""

# creation time as written: date, optional time with fraction, zone suffix ignored
_TS_RE = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:[.][0-9]{1,9})?)?))?"
          r"\s*(?:Z|UTC|[+-][0-9]{2}(?::?[0-9]{2})?)?$")
CREATED_TS_SQL = (
    f"CASE WHEN regexp_matches(trim(created), '{_TS_RE}') THEN try_cast("
    f"regexp_extract(trim(created), '{_TS_RE}', 1) || ' ' || "
    f"coalesce(NULLIF(regexp_extract(trim(created), '{_TS_RE}', 2), ''), '00:00:00') AS TIMESTAMP) END"
)


def _current_cte() -> str:
    from paystar.operators.current import CURRENT_PAYMENTS_SQL

    return f"WITH cur AS ({CURRENT_PAYMENTS_SQL})"


FIRST_AND_LAST_PAYMENT_PER_USER_SQL = f"""{_current_cte()}
SELECT user_id, count(*) AS n_payments, count(DISTINCT school_id) AS n_schools,
       min(ts) AS first_created_ts, max(ts) AS last_created_ts, arg_min(id, (ts, id)) FILTER (WHERE ts IS NOT NULL) AS first_payment_id
FROM (SELECT user_id, school_id, id, {CREATED_TS_SQL} AS ts FROM cur WHERE user_id IS NOT NULL)
GROUP BY user_id"""

USER_PAYMENT_HISTORY_SQL = f"""{_current_cte()}
SELECT user_id, currency, CAST(id AS BIGINT) AS id, created_ts,
       CAST(row_number() OVER w AS INT) AS seq,
       sum(coalesce(total_amount, 0)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_paid
FROM (SELECT user_id, NULLIF(upper(trim(currency_code)), '') AS currency, id,
             {CREATED_TS_SQL} AS created_ts, total_amount
      FROM cur WHERE status = 1 AND user_id IS NOT NULL)
WHERE created_ts IS NOT NULL
WINDOW w AS (PARTITION BY user_id, currency ORDER BY created_ts, id)"""

PAYMENT_SESSIONS_SQL = f"""{_current_cte()}
SELECT payment_user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_payments,
       count(*) FILTER (WHERE status = 1) AS n_paid
FROM (SELECT *, sum(new) OVER (PARTITION BY payment_user_id ORDER BY ts, id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
      FROM (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY payment_user_id ORDER BY ts, id) IS NULL
                             OR ts - lag(ts) OVER (PARTITION BY payment_user_id ORDER BY ts, id)
                                > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
            FROM (SELECT payment_user_id, id, status, {CREATED_TS_SQL} AS ts FROM cur
                  WHERE payment_user_id IS NOT NULL) WHERE ts IS NOT NULL))
GROUP BY payment_user_id, session"""

PAYER_EMAIL_HISTORY_SQL = f"""
WITH e AS (SELECT payment_user_id, logged_at, {_EMAIL_SQL} AS email FROM payment_records
           WHERE payment_user_id IS NOT NULL AND {_EMAIL_SQL} IS NOT NULL),
c AS (SELECT * FROM (SELECT *, lag(email) OVER (PARTITION BY payment_user_id ORDER BY logged_at, email) AS prev FROM e)
      WHERE prev IS NULL OR prev <> email)
SELECT payment_user_id,
       CAST(row_number() OVER (PARTITION BY payment_user_id ORDER BY logged_at, email) AS INT) AS version,
       email, logged_at AS valid_from,
       lead(logged_at) OVER (PARTITION BY payment_user_id ORDER BY logged_at, email) AS valid_to
FROM c"""
