"""Rewriting stored tables: repair after bad loads, and merging of small files.

A rewrite never touches the files that readers use. It writes a new version of the table beside them, checks
it, and publishes it by creating one empty marker file. A job that stops midway therefore leaves a complete table, old
or new. Files of older versions stay until the owner of the warehouse removes them; ``superseded`` lists them.

Only one rewrite of a table may run at a time, and no load beside it. A table that changes during its rewrite is noticed, and the
new version is not published. A load that was stopped has to be finished before a rewrite, as it writes its open files again.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.operators.compare import row_differences, table_digest
from paystar.operators.star import conform_to_table
from paystar.plans.etl import build_and_check, stage_typed_records
from paystar.plans.warehouse import Warehouse, read_table, stage_dataset, write_sorted
from paystar.schemas import STAR_TABLE_ORDER, STAR_TABLES, TableSpec
from paystar.session import create_marker, join_path, list_names, path_exists, stored_bytes


class TableChanged(RuntimeError):
    """A table changed while a new version of it was written."""


class Rewrite:
    """One new version of a table: written, then checked by the caller, then published."""

    def __init__(self, wh: Warehouse, spec: TableSpec):
        self.wh, self.spec = wh, spec
        self._before = self._state()
        number = int((wh.version(spec.name) or "0").partition("-")[0]) + 1
        self._name = f"{number:08d}-{uuid.uuid4().hex}"
        self.path = join_path(wh.root, "_versions", spec.name, self._name)

    def _state(self) -> tuple[str, list[str]]:
        return self.wh.path(self.spec.name), sorted(self.wh.read(self.spec.name).inputFiles())

    def write(self, rows: DataFrame, n_files: int | None = None) -> DataFrame:
        """Store the version's rows sorted on the table's key, and return them as stored."""
        write_sorted(rows, self.spec, self.path, mode="error", n_files=n_files)
        return read_table(self.wh.spark, self.path, self.spec)

    def publish(self) -> None:
        """Make this version the table, in one step."""
        if self._state() != self._before:
            raise TableChanged(f"{self.spec.name} was loaded or rewritten by another job")
        create_marker(self.wh.spark, join_path(self.wh.root, "_published", self.spec.name, self._name))


def superseded(wh: Warehouse) -> list[str]:
    """Folders under the warehouse that no read or load uses any more, with old or unpublished versions of its tables."""
    old = []
    for table in STAR_TABLE_ORDER:
        current = wh.path(table)
        folders = [join_path(wh.root, "_versions", table, v) for v in list_names(wh.spark, join_path(wh.root, "_versions", table))]
        first = join_path(wh.root, table)
        old += [f for f in ([first] if path_exists(wh.spark, first) else []) + folders if f != current]
    return old


# ---------------------------------------------------------------- repair

REPAIR_SCHEMA = "table_name string, n_missing bigint, n_surplus bigint, n_rows bigint"


def repair_star_tables(spark: SparkSession, records: DataFrame, warehouse_root: str, work_root: str) -> DataFrame:
    """Bring the star tables back to what one load of ``records`` gives: (table_name, n_missing, n_surplus, n_rows).

    ``n_missing`` and ``n_surplus`` count the row copies that a table lacked or had too many, and ``n_rows`` its rows after the
    repair. The differing rows are kept under ``work_root``/differences, with these counts for each. A table
    without differences isn't changed. Rows that break a table's contract stay out of it.
    """
    wh = Warehouse(spark, warehouse_root)
    staged = stage_typed_records(records, join_path(work_root, "stage"))
    out = []
    for table in STAR_TABLE_ORDER:
        spec = STAR_TABLES[table]
        rewrite = Rewrite(wh, spec)
        # stored first, as finding the ranges of a sorted write would build the rows once more
        built = conform_to_table(build_and_check(staged, table, []).where(F.size("_broken") == 0), spec)
        clean = rewrite.write(stage_dataset(built, join_path(work_root, "built"), table))
        path = join_path(work_root, "differences", table)
        row_differences(clean, wh.read(table)).write.mode("overwrite").parquet(path)
        n_missing, n_surplus = spark.read.parquet(path).agg(F.sum("n_missing"), F.sum("n_surplus")).first()
        if n_missing or n_surplus:
            rewrite.publish()
        out.append((table, n_missing or 0, n_surplus or 0, clean.count()))
    return spark.createDataFrame(out, REPAIR_SCHEMA)


# ---------------------------------------------------------------- compaction

COMPACTION_SCHEMA = "table_name string, n_rows bigint, n_files_before bigint, n_files_after bigint"


def compact_star_tables(spark: SparkSession, warehouse_root: str, file_bytes: int = 256 << 20, file_rows: int = 2_000_000) -> DataFrame:
    """Rewrite each star table in sorted files: (table_name, n_rows, n_files_before, n_files_after).

    A file has about ``file_bytes`` or ``file_rows``, whichever is less. One task sorts the rows of a file, and well-compressed rows need many
    times their stored size in memory.
    The new files are range-partitioned on the table's sort key, so that a lookup skips most of them. They replace the
    old ones only if both hold the same rows, each as often. A table without files is left alone.
    """
    wh = Warehouse(spark, warehouse_root)
    out = []
    for table in STAR_TABLE_ORDER:
        old = wh.read(table)
        n_before = len(old.inputFiles())
        if not n_before:
            out.append((table, 0, 0, 0))
            continue
        rewrite = Rewrite(wh, STAR_TABLES[table])
        digest = table_digest(old)
        n_files = math.ceil(max(stored_bytes(spark, wh.path(table)) / file_bytes, digest[0] / file_rows))
        new = rewrite.write(old, n_files=min(n_before, n_files))
        if table_digest(new) != digest:
            raise RuntimeError(f"the merged files of {table} don't hold the rows of the old ones")
        rewrite.publish()
        out.append((table, digest[0], n_before, len(new.inputFiles())))
    return spark.createDataFrame(out, COMPACTION_SCHEMA)
