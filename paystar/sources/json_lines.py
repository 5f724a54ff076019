"""JSON Lines payment logs: one candidate record per line.

One pass classifies every line and writes it once, partitioned by outcome: accepted
lines as typed records, rejected lines (with their reason and text) as the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.schemas import RECORD_COLUMNS
from paystar.session import join_path, path_exists
from paystar.sources.json_records import classify_lines

TYPED_COLUMNS = RECORD_COLUMNS + ["log_file", "line_no"]
QUARANTINE_COLUMNS = ["log_file", "line_no", "reason", "line"]


def ingest_lines(lines: DataFrame, out_root: str) -> None:
    """Classify lines and write accepted and rejected ones under ``out_root``."""
    # No filter before the write: a filter would evaluate the binding expressions a
    # second time. Skipped lines land in their own partition, which nothing reads.
    classified = classify_lines(lines).select(
        *RECORD_COLUMNS, "log_file", "line_no", "reason", "line", "outcome")
    classified.write.mode("overwrite").partitionBy("outcome").parquet(join_path(out_root, "lines"))


def _outcome(spark: SparkSession, out_root: str, outcome: str, cols: list[str]) -> DataFrame:
    path = join_path(out_root, "lines", f"outcome={outcome}")
    if not path_exists(spark, path):
        schema = spark.read.parquet(join_path(out_root, "lines")).schema if path_exists(
            spark, join_path(out_root, "lines")) else None
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema).select(*cols)
    return spark.read.parquet(path).select(*cols)


def accepted_records(spark: SparkSession, out_root: str) -> DataFrame:
    """The typed table: 16 fields plus log_file and line_no."""
    return _outcome(spark, out_root, "accepted", TYPED_COLUMNS)


def quarantined_lines(spark: SparkSession, out_root: str) -> DataFrame:
    """The quarantine: log_file, line_no, reason and the line unchanged."""
    return _outcome(spark, out_root, "rejected", QUARANTINE_COLUMNS)


def log_file_inventory(lines: DataFrame) -> DataFrame:
    """Per log file: lines received, skipped, accepted and rejected, and arrival span."""
    c = classify_lines(lines.select("log_file", "line_no", "line", "received_at"))
    return c.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("outcome") == "skipped").alias("n_blank"),
        F.count_if(F.col("outcome") == "accepted").alias("n_accepted"),
        F.count_if(F.col("outcome") == "rejected").alias("n_rejected"),
        F.max("line_no").alias("max_line_no"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
