"""Payment records as a table, and their binding to the declared 16-field schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.schemas import RAW_RECORD_COLUMNS, RECORD_FIELDS
from paystar.session import join_path

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def table_path(data_dir: str, name: str) -> str:
    """Parquet file of a named table inside a data folder."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_payment_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw payment records: 16 record fields plus ``log_file`` and ``logged_at``."""
    return read_table(spark, data_dir, "payment_records").select(*RAW_RECORD_COLUMNS)


def checked_int(col: Column, name: str) -> Column:
    """Cast to 32-bit INT, failing the job (never nulling or wrapping) when out of range."""
    fits = col.isNull() | col.between(F.lit(INT32_MIN), F.lit(INT32_MAX))
    return F.when(fits, col.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"value out of 32-bit range in {name}: "), col.cast("string")))
    )


def bind_record_schema(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Bind records to the declared 16-field schema.

    Integer fields become INT (the job fails on a value outside 32 bits), ``total_amount``
    is narrowed to a 32-bit float, text is unchanged and NULL stays NULL. Columns named in
    ``keep`` are carried along after the 16 fields.
    """
    cols = []
    for name, dtype in RECORD_FIELDS:
        c = F.col(name)
        if dtype.typeName() == "integer":
            cols.append(checked_int(c, name).alias(name))
        else:
            cols.append(c.cast(dtype).alias(name))
    return records.select(*cols, *(keep or []))
