"""The star ETL: bind, stage, build, check, store.

``star_etl_run`` loads all records as one batch. ``star_etl_restart`` loads log file by
log file with a durable ledger, so a run stopped after any step and started again ends
as one clean run. ``incremental_log_load`` appends each logging day's new files and
skips files already loaded.

Each table's built rows are written once to a batch folder with their broken contract
rules; passing rows go from there to the warehouse table (sorted on its key) and
breaking rows to the rejects table, so the build never runs twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.operators.contracts import broken_rules
from paystar.operators.invoices import invoice_dim
from paystar.operators.star import (
    conform_to_table,
    payments_fact_build,
    time_dim_build,
    user_dim_build,
)
from paystar.plans.warehouse import Warehouse, clustered, rejects_rows, stage_dataset
from paystar.schemas import STAR_TABLE_ORDER, STAR_TABLES
from paystar.session import join_path, path_exists
from paystar.sources.records import bind_record_schema

LOAD_RESULT_SCHEMA = "table_name string, n_loaded bigint, n_rejected bigint"

Builder = Callable[[DataFrame, list], DataFrame]

BUILDERS: dict[str, Builder] = {
    "payments_fact": lambda staged, scope: payments_fact_build(staged, scope),
    "user_dim": lambda staged, scope: user_dim_build(staged, scope),
    "time_dim": lambda staged, scope: time_dim_build(staged, scope),
    "invoice_dim": lambda staged, scope: invoice_dim(staged, scope),
}


class StopRequested(RuntimeError):
    """Raised by a step hook to stop a job between steps (used to exercise restarts)."""


def _noop(_: str) -> None:
    return None


def build_and_check(staged: DataFrame, table: str, scope: list[str]) -> DataFrame:
    """Built rows of one table (before type conversion) with their broken rules."""
    built = BUILDERS[table](staged, scope)
    return built.withColumn("_broken", broken_rules(STAR_TABLES[table]))


def _store_batch(spark: SparkSession, flagged_path: str, wh: Warehouse, table: str) -> tuple[str, int, int]:
    """Append one written batch to its table and the rejects table; return (table, n_loaded, n_rejected)."""
    spec = STAR_TABLES[table]
    batch = spark.read.parquet(flagged_path)
    ok = F.size("_broken") == 0
    n_loaded, n_rejected = batch.agg(F.count_if(ok), F.count_if(~ok)).first()
    if n_loaded:
        keys = list(spec.sort_key) + list(spec.cluster_key)
        clustered(conform_to_table(batch.where(ok), spec), keys).write.mode("append").parquet(wh.path(table))
    if n_rejected:
        rejects_rows(batch.where(~ok), spec).write.mode("append").parquet(wh.path("rejects"))
    return table, n_loaded, n_rejected


def stage_typed_records(records: DataFrame, stage_root: str, keep: list[str] | None = None) -> DataFrame:
    """Bind to the 16-field schema and stage once for all four tables."""
    return stage_dataset(bind_record_schema(records, keep=keep), stage_root, "typed_records")


def star_etl_run(
    spark: SparkSession,
    records: DataFrame,
    warehouse_root: str,
    work_root: str,
) -> DataFrame:
    """Build, check and append all four tables from ``records`` as one load.

    Returns (table_name, n_loaded, n_rejected), n_loaded + n_rejected being the table's
    built row count. A second run over the same records appends everything again.
    """
    wh = Warehouse(spark, warehouse_root)
    staged = stage_typed_records(records, join_path(work_root, "stage"))
    out = []
    for table in STAR_TABLE_ORDER:
        flagged_path = join_path(work_root, "batches", table)
        build_and_check(staged, table, []).write.mode("overwrite").parquet(flagged_path)
        out.append(_store_batch(spark, flagged_path, wh, table))
    return spark.createDataFrame(out, LOAD_RESULT_SCHEMA)


# ---------------------------------------------------------------- resumable loads

def _complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has ended; Spark adds this marker last."""
    return path_exists(spark, join_path(path, "_SUCCESS"))


def _load_new_files(spark: SparkSession, records: DataFrame, files: DataFrame, scope: str, root: str,
                    on_step: Callable[[str], None]) -> DataFrame:
    """Load the records of all files that no earlier run has taken up; return every scope's counts.

    A batch's list of files is written before anything else. A later run finishes the batches
    that a stop left open, with the files listed then, before it takes up new ones. Each batch
    writes its own folder of every table and then the counts, so that a table which has counts
    is done, and any other is written again from scratch. ``files`` has ``log_file`` and ``scope``,
    the column within which records pair up.
    """
    wh = Warehouse(spark, join_path(root, "warehouse"))
    path = lambda kind, *parts: join_path(root, kind, *parts)
    number = 0
    while True:
        batch = f"batch={number}"
        listed = path("_files", batch)
        if not _complete(spark, listed):
            # a stop can leave this batch's own list half written: those files are still to be loaded
            taken = spark.read.parquet(path("_files")).where(F.col("batch") < number).select("log_file") if number else None
            new = files.join(taken, "log_file", "left_anti") if number else files
            if new.isEmpty():
                break
            new.write.mode("overwrite").parquet(listed)
        on_step("listed")
        open_tables = [t for t in STAR_TABLE_ORDER if not _complete(spark, path("_counts", batch, f"table_name={t}"))]
        if open_tables:
            mine = spark.read.parquet(listed)
            todo = records.drop(scope) if scope != "log_file" else records
            staged = stage_typed_records(todo.join(mine, "log_file"), path("stage"), keep=[scope])
            on_step("staged")
        for table in open_tables:
            spec, flagged_path = STAR_TABLES[table], path("batches", table)
            build_and_check(staged, table, [scope]).write.mode("overwrite").parquet(flagged_path)
            on_step(f"{table}:built")
            built = spark.read.parquet(flagged_path)
            ok = F.size("_broken") == 0
            keys = list(spec.sort_key) + list(spec.cluster_key)
            clustered(conform_to_table(built.where(ok), spec), keys).write.mode("overwrite").parquet(join_path(wh.path(table), batch))
            (rejects_rows(built.where(~ok), spec).drop("table_name").write.mode("overwrite")
             .parquet(join_path(wh.path("rejects"), batch, f"table_name={table}")))
            on_step(f"{table}:stored")
            (built.groupBy(scope).agg(F.count_if(ok).alias("n_loaded"), F.count_if(~ok).alias("n_rejected"))
             .write.mode("overwrite").parquet(path("_counts", batch, f"table_name={table}")))
            on_step(f"{table}:recorded")
        number += 1
    if not number:
        return files.limit(0).select(scope, F.lit("").alias("table_name"), F.lit(0).alias("n_loaded"), F.lit(0).alias("n_rejected"))
    scopes = spark.read.parquet(path("_files")).where(F.col("batch") < number).select(scope).distinct()
    # every scope has a row for each of the four tables
    every = scopes.withColumn("table_name", F.explode(F.array(*map(F.lit, STAR_TABLE_ORDER))))
    counts = spark.read.parquet(path("_counts")).groupBy(scope, "table_name").agg(F.sum("n_loaded").alias("n_loaded"), F.sum("n_rejected").alias("n_rejected"))
    return every.join(counts, [scope, "table_name"], "left").fillna(0, ["n_loaded", "n_rejected"])


def star_etl_restart(spark: SparkSession, records: DataFrame, root: str, on_step: Callable[[str], None] = _noop) -> DataFrame:
    """Load records log file by log file, resumably: (table_name, n_loaded, n_rejected).

    Each file is built alone: records pair by (log_file, id) and invoice lines are distinct
    within a file. Files that arrive after a finished run are loaded by the next one. ``on_step``
    is called after every step; raising ``StopRequested`` there stops the job.
    """
    counts = _load_new_files(spark, records, records.select("log_file").distinct(), "log_file", root, on_step)
    tables = spark.createDataFrame([(t,) for t in STAR_TABLE_ORDER], "table_name string")
    totals = counts.groupBy("table_name").agg(F.sum("n_loaded").cast("bigint").alias("n_loaded"), F.sum("n_rejected").cast("bigint").alias("n_rejected"))
    return tables.join(totals, "table_name", "left").fillna(0, ["n_loaded", "n_rejected"])


def incremental_log_load(spark: SparkSession, records: DataFrame, root: str, on_step: Callable[[str], None] = _noop) -> DataFrame:
    """Append each logging day's new log files to the star tables.

    A file's day is the date of its earliest logged_at. Files already loaded are skipped. Each
    day's new files are built together: records pair by (load_day, id), and invoice lines are
    distinct within the day. Returns (load_day, table_name, n_loaded, n_rejected) for all days
    loaded so far, with a row for every table.
    """
    days = records.groupBy("log_file").agg(F.to_date(F.min("logged_at")).alias("load_day"))
    return _load_new_files(spark, records, days, "load_day", root, on_step).select(
        "load_day", "table_name", F.col("n_loaded").cast("bigint").alias("n_loaded"), F.col("n_rejected").cast("bigint").alias("n_rejected"))
