"""A fact table that always holds the rows of each payment's newest record.

New records don't rewrite the table. Their rows go to small change files, and reading puts them in place of the
payment's older rows. When the changes have grown to a share of the table, both are written together as its new
base. So the cost of a batch follows its own size, and each row is rewritten a few times while the table grows by a factor.

Folders count once they are complete, so a stopped batch or merge leaves the table as it was.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paystar.operators.current import current_payments
from paystar.operators.star import conform_to_table, payments_fact_build
from paystar.plans.warehouse import clustered
from paystar.schemas import PAYMENTS_FACT
from paystar.session import join_path, list_names, path_exists, stored_bytes
from paystar.sources.records import bind_record_schema

_TASK_ROWS = 100_000
_VERSION = ["logged_at", "log_file"]
_SCHEMA = T.StructType([*(T.StructField(n, t) for n, t in PAYMENTS_FACT.columns), T.StructField("logged_at", T.TimestampNTZType()),
                        T.StructField("log_file", T.StringType()), T.StructField("batch", T.IntegerType())])


def _complete(spark: SparkSession, folder: str) -> list[int]:
    """The numbers of the complete parts of a folder, ascending."""
    names = [n for n in list_names(spark, folder) if path_exists(spark, join_path(folder, n, "_SUCCESS"))]
    return sorted(int(n.partition("=")[2]) for n in names)


def _parts(spark: SparkSession, path: str) -> tuple[int | None, list[int]]:
    """The number of the newest base, and the batches after it."""
    base = max(_complete(spark, join_path(path, "base")), default=None)
    return base, [b for b in _complete(spark, join_path(path, "changes")) if base is None or b > base]


def _tasks(df: DataFrame, task_rows: int) -> int:
    return max(1, math.ceil(df.count() / task_rows))


def _stored_rows(spark: SparkSession, path: str, task_rows: int = _TASK_ROWS) -> DataFrame:
    """The current fact rows with the version of their record and the batch that brought it."""
    base, batches = _parts(spark, path)
    folders = [join_path(path, "base", f"upto={base}")] if base is not None else []
    folders += [join_path(path, "changes", f"number={b}") for b in batches]
    rows = spark.read.schema(_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], _SCHEMA)
    if not batches:
        return rows
    # a record that came late may be older than the one in the table
    newest = F.dense_rank().over(Window.partitionBy("id").orderBy(F.desc_nulls_last("logged_at"), F.desc_nulls_last("log_file"), F.desc("batch")))
    return rows.repartition(_tasks(rows, task_rows), "id").withColumn("_place", newest).where("_place = 1").drop("_place")


def upsert_payments(spark: SparkSession, records: DataFrame, path: str, merge_share: float = 0.25, task_rows: int = _TASK_ROWS) -> None:
    """Take up a batch of records, in any order of time; those without an id are left out.

    Of two records of a payment, the one with the later logged_at counts, then the greater log_file, then the later batch, and
    within a batch the greater row. The changes are merged into the base once they exceed ``merge_share`` of its bytes.
    One task sorts about ``task_rows`` stored rows, or as many records and their fact rows, however large the table and the batch are.
    """
    n_tasks = _tasks(records, task_rows)
    number = max([-1, *_complete(spark, join_path(path, "changes"))]) + 1
    # dealt by id first, as a task would otherwise sort all records of its part of the input
    typed = bind_record_schema(current_payments(records.where("id is not null").repartition(n_tasks, "id")), keep=_VERSION)
    built = payments_fact_build(typed, _VERSION, assume_unique_id=True)
    rows = conform_to_table(built, PAYMENTS_FACT, keep=_VERSION).withColumn("batch", F.lit(number))
    clustered(rows, ["id"], n_files=n_tasks).write.mode("overwrite").parquet(join_path(path, "changes", f"number={number}"))
    base, batches = _parts(spark, path)
    size = sum(stored_bytes(spark, join_path(path, "changes", f"number={b}")) for b in batches)
    if base is None or size > merge_share * stored_bytes(spark, join_path(path, "base", f"upto={base}")):
        rows = _stored_rows(spark, path, task_rows)
        clustered(rows, ["id"], n_files=_tasks(rows, task_rows)).write.mode("overwrite").parquet(join_path(path, "base", f"upto={number}"))


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The fact rows of every payment's newest record."""
    return _stored_rows(spark, path).select(*PAYMENTS_FACT.column_names)
