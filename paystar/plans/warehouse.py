"""Path-based Parquet tables: staging, by-name appends and clustered (sorted) storage.

Tables live in folders under a warehouse root. Appends match columns by name and write
nothing for an empty batch. Each write clusters rows on the table's sort key: range
partitioning gives files whose key ranges overlap at most at their ends, and rows are
sorted within each file, so Parquet min/max statistics let key lookups skip files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paystar.operators.star import conform_to_table
from paystar.schemas import STAR_TABLES, TableSpec
from paystar.session import join_path, list_names, path_exists

REJECTS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("broken_rules", T.ArrayType(T.StringType())),
    T.StructField("row_json", T.StringType()),
])


def stage_dataset(df: DataFrame, stage_root: str, name: str) -> DataFrame:
    """Write ``df`` durably under ``name`` (replacing any earlier copy) and read it back.

    Later steps read the staged copy, so they can rerun from it alone and the lineage
    back to the source is cut.
    """
    path = join_path(stage_root, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def clustered(df: DataFrame, keys: list[str], within: list[str] | None = None,
              n_files: int | None = None) -> DataFrame:
    """Range-partition on ``within + keys`` and sort each partition the same way.

    Without ``n_files`` the shuffle partition count applies and adaptive execution may
    merge neighbouring ranges, which keeps the ranges disjoint.
    """
    order = (within or []) + keys
    parted = df.repartitionByRange(n_files, *order) if n_files else df.repartitionByRange(*order)
    return parted.sortWithinPartitions(*order)


def write_sorted(df: DataFrame, spec: TableSpec, path: str, mode: str = "append",
                 n_files: int | None = None) -> None:
    """Store rows clustered on the table's sort key (see module docstring)."""
    keys = list(spec.sort_key) + list(spec.cluster_key)
    clustered(df, keys, n_files=n_files).write.mode(mode).parquet(path)


def read_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """A stored table in its column order; a table never written reads as empty."""
    schema = T.StructType([T.StructField(n, t, True) for n, t in spec.columns])
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    # loads may add folders of their own to the table's
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path).select(*spec.column_names)


def create_table(spark: SparkSession, path: str, spec: TableSpec) -> None:
    """Declare a table by storing its columns without any row."""
    spark.createDataFrame([], T.StructType([T.StructField(n, t, True) for n, t in spec.columns])).write.parquet(path)


DESCRIPTION_SCHEMA = "table_name string, position int, column_name string, data_type string, nullable boolean, n_nulls bigint"


def describe_table(spark: SparkSession, path: str, spec: TableSpec) -> list[tuple]:
    """(table, position, column, type, nullable, n_nulls) of each column as it is stored."""
    stored = spark.read.parquet(path)
    n_nulls = stored.agg(*(F.count_if(F.col(c).isNull()) for c in stored.columns)).first()
    return [(spec.name, i + 1, f.name, f.dataType.simpleString(), f.name in spec.nullable, n) for i, (f, n) in enumerate(zip(stored.schema, n_nulls))]


def append_by_name(df: DataFrame, spec: TableSpec, path: str) -> bool:
    """Append matching columns by name; write no file for an empty batch.

    Returns True when rows were written.
    """
    if df.isEmpty():
        return False
    missing = [c for c in spec.column_names if c not in df.columns]
    if missing:
        raise ValueError(f"batch lacks columns of {spec.name}: {missing}")
    write_sorted(conform_to_table(df, spec), spec, path, mode="append")
    return True


def rejects_rows(batch: DataFrame, spec: TableSpec, keep: list[str] | None = None) -> DataFrame:
    """Rows routed to the rejects table: which table, which rules, and the row as JSON."""
    return batch.select(
        *(keep or []),
        F.lit(spec.name).alias("table_name"),
        F.col("_broken").alias("broken_rules"),
        F.to_json(F.struct(*spec.column_names)).alias("row_json"),
    )


class Warehouse:
    """The four star tables and the rejects table under one root folder.

    A table lies in the folder of its name until a rewrite publishes another version of it (``versions``).
    Loads and reads then use the newest version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def version(self, table: str) -> str | None:
        """The name of the table's newest published version; None before the first rewrite."""
        return next(reversed(list_names(self.spark, join_path(self.root, "_published", table))), None)

    def path(self, table: str) -> str:
        version = self.version(table)
        return join_path(self.root, "_versions", table, version) if version else join_path(self.root, table)

    def read(self, table: str) -> DataFrame:
        return read_table(self.spark, self.path(table), STAR_TABLES[table])

    def read_rejects(self) -> DataFrame:
        path = self.path("rejects")
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], REJECTS_SCHEMA)
        return self.spark.read.schema(REJECTS_SCHEMA).parquet(path)
