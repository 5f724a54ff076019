"""Robust and approximate statistics per group.

``exact_group_median`` finds exact medians without sorting or collecting a whole group
in one task: an approximate quantile sketch (partial aggregation) brackets the middle
ranks in a narrow value band, the band is verified with exact counts, and only rows
inside it are ranked, once for each different value. A group whose band misses the middle is
ranked whole, so the result is always exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystar.functions.text import currency

SKETCH_ACCURACY = 10_000
_BAND = 3.0 / SKETCH_ACCURACY


def exact_group_median(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """(group..., median) with the mean of the two middle values for an even count."""
    x = F.col(value)
    rows = df.select(*group, x.alias("_x")).where(F.col("_x").isNotNull())
    sketch = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_x", [max(0.0, 0.5 - _BAND), min(1.0, 0.5 + _BAND)],
                            SKETCH_ACCURACY).alias("_b"),
    ).select(*group, "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"))
    counted = rows.join(sketch, group).groupBy(*group).agg(
        F.count_if(F.col("_x") < F.col("_lo")).alias("_below"),
        F.count_if(F.col("_x") <= F.col("_hi")).alias("_upto"),
    )
    r1 = F.floor((F.col("_n") + 1) / 2)
    r2 = F.floor(F.col("_n") / 2) + 1
    bounds = sketch.join(counted, group).select(
        *group, r1.alias("_r1"), r2.alias("_r2"),
        (F.col("_below") < r1) & (F.col("_upto") >= r2), "_lo", "_hi", "_below",
    ).toDF(*group, "_r1", "_r2", "_ok", "_lo", "_hi", "_below").select(
        *group, "_r1", "_r2",
        F.when(F.col("_ok"), F.col("_lo")).otherwise(F.lit(float("-inf"))).alias("_lo"),
        F.when(F.col("_ok"), F.col("_hi")).otherwise(F.lit(float("inf"))).alias("_hi"),
        F.when(F.col("_ok"), F.col("_below")).otherwise(F.lit(0)).alias("_below"),
    )
    # equal values count as one row, so that a common amount is no burden
    band = (rows.join(bounds, group).where(F.col("_x").between(F.col("_lo"), F.col("_hi")))
            .groupBy(*group, "_x", "_r1", "_r2", "_below").agg(F.count(F.lit(1)).alias("_times")))
    upto = F.sum("_times").over(Window.partitionBy(*group).orderBy("_x")) + F.col("_below")
    holds = lambda rank: (F.col(rank) <= F.col("_upto")) & (F.col(rank) > F.col("_upto") - F.col("_times"))
    return (
        band.withColumn("_upto", upto).where(holds("_r1") | holds("_r2"))
        .groupBy(*group).agg(F.avg("_x").alias("median"))
    )


def amount_outliers_by_school(current: DataFrame, k: float = 5.0) -> DataFrame:
    """Paid payments whose amount is more than k MADs from their group's median."""
    group = ["school_id", "currency"]
    paid = (
        current.where(F.col("status") == 1)
        .select(F.col("id").cast("bigint").alias("id"), "school_id",
                currency(F.col("currency_code")).alias("currency"), "total_amount")
        .where(F.col("school_id").isNotNull() & F.col("currency").isNotNull()
               & F.col("total_amount").isNotNull())
    )
    med = exact_group_median(paid, group, "total_amount").withColumnRenamed("median", "median_amount")
    dev = paid.join(med, group).withColumn("_dev", F.abs(F.col("total_amount") - F.col("median_amount")))
    mad = exact_group_median(dev, group, "_dev").withColumnRenamed("median", "mad")
    return (
        dev.join(mad, group)
        .where((F.col("mad") > 0) & (F.col("_dev") > F.lit(k) * F.col("mad")))
        .select("id", "school_id", "currency", "total_amount", "median_amount", "mad")
    )


def approx_distinct_payers_by_school(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct payers per school (relative standard deviation ``rsd``)."""
    return (
        records.where(F.col("school_id").isNotNull())
        .groupBy("school_id")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.approx_count_distinct("payment_user_id", rsd).cast("double").alias("n_payers_estimate"),
        )
    )


def approx_amount_quantiles_by_currency(current: DataFrame, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Median, p90 and p99 of paid amounts per currency, rank error at most n / accuracy."""
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        current.where(F.col("status") == 1)
        .select(currency(F.col("currency_code")).alias("currency"), "total_amount")
        .where(F.col("currency").isNotNull() & F.col("total_amount").isNotNull())
        .groupBy("currency")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("currency", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                F.col("_q")[2].alias("p99"))
    )


def approx_top_fee_ids(fee_lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Fee ids holding at least ``share`` of all fee lines.

    Counts per fee id are exact (a partially aggregated count), which meets any error
    bound; the threshold comes from one count of all lines.
    """
    lines = fee_lines.where(F.col("fee_id").isNotNull()).select("fee_id")
    n = lines.count()
    return (
        lines.groupBy("fee_id").agg(F.count(F.lit(1)).alias("n_lines_estimate"))
        .where(F.col("n_lines_estimate") >= F.lit(share * n))
    )


def _amount_outliers_sql() -> str:
    from paystar.operators.current import CURRENT_PAYMENTS_SQL

    return f"""
WITH cur AS ({CURRENT_PAYMENTS_SQL}),
p AS (SELECT CAST(id AS BIGINT) AS id, school_id, NULLIF(upper(trim(currency_code)), '') AS currency,
             total_amount FROM cur WHERE status = 1),
q AS (SELECT * FROM p WHERE school_id IS NOT NULL AND currency IS NOT NULL AND total_amount IS NOT NULL),
m AS (SELECT school_id, currency, median(total_amount) AS median_amount FROM q GROUP BY ALL),
d AS (SELECT q.*, m.median_amount, abs(q.total_amount - m.median_amount) AS dev
      FROM q JOIN m USING (school_id, currency)),
s AS (SELECT school_id, currency, median(dev) AS mad FROM d GROUP BY ALL)
SELECT id, school_id, currency, total_amount, median_amount, mad
FROM d JOIN s USING (school_id, currency) WHERE mad > 0 AND dev > 5 * mad"""


# Reference SQL (DuckDB): exact medians and MADs, then the outliers.
AMOUNT_OUTLIERS_BY_SCHOOL_SQL = _amount_outliers_sql()
