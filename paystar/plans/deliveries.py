"""Deliveries: each school gets its own payments and invoice lines, apart from those of others.

The folder of a delivery run holds ``payments`` and ``lines``, each with one folder a school (``delivery=<school_id>``), and
``manifest``. The manifest is written last, once the stored rows were found to be the built ones. A run without it is unfinished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.operators.compare import digest_sums, row_differences
from paystar.operators.current import current_payments
from paystar.operators.invoices import invoice_dim
from paystar.plans.warehouse import clustered, stage_dataset
from paystar.session import join_path

SCHOOL = "delivery"
KEPT_BACK = ("invoices", "log_file", "logged_at")


class DeliveryDiffers(RuntimeError):
    """A school's stored rows are not the ones built for it."""


def _store(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows in one folder a school, and read them back.

    Ranges over school and id keep a small school in few files, and spread a large one over many tasks. Their number is fixed, as
    Spark would merge small ranges into one task, which then writes the files of all schools one by one.
    """
    n_ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    clustered(rows, ["id"], within=[SCHOOL], n_files=n_ranges).write.partitionBy(SCHOOL).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _check(built: DataFrame, stored: DataFrame, table: str) -> None:
    """Compare the rows of each school by their number and hashes."""
    expected, found = (rows.groupBy(SCHOOL).agg(*digest_sums(rows.columns)) for rows in (built, stored))
    differing = row_differences(expected, found).first()
    if differing:
        raise DeliveryDiffers(f"the stored {table} of school {differing[SCHOOL]} are not the ones built for it")


def deliver_to_schools(spark: SparkSession, records: DataFrame, folder: str, work_root: str) -> DataFrame:
    """Write a delivery for each school under ``folder``, and return the manifest: (school_id, n_payments, n_lines, control_total).

    ``payments`` holds the school's current payments without payload text and log columns, and ``lines`` their distinct typed
    invoice lines. ``control_total`` sums the payments' amounts, whatever their status or currency. Payments without a
    school go to nobody. ``folder`` must be new.
    """
    with_school = current_payments(records).where("school_id is not null").withColumn(SCHOOL, F.col("school_id").cast("bigint"))
    staged = stage_dataset(with_school, work_root, "current_payments")
    built = {"payments": staged.drop(*KEPT_BACK), "lines": invoice_dim(staged, scope=[SCHOOL])}
    stored = {}
    for table, rows in built.items():
        stored[table] = _store(rows, join_path(folder, table))
        _check(rows, stored[table], table)
    totals = stored["payments"].groupBy(SCHOOL).agg(
        F.count(F.lit(1)).alias("n_payments"), F.coalesce(F.sum("total_amount"), F.lit(0)).cast("double").alias("control_total"))
    n_lines = stored["lines"].groupBy(SCHOOL).agg(F.count(F.lit(1)).alias("n_lines"))
    manifest = totals.join(n_lines, SCHOOL, "left").select(
        F.col(SCHOOL).alias("school_id"), "n_payments", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), "control_total")
    return stage_dataset(manifest, folder, "manifest")
