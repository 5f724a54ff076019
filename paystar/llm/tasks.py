"""Small helpers that the operators of this package share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paystar.llm.encoding import forget_encoders
from paystar.session import fresh_dir, ship_package


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and return it as read from there.

    Later steps then start from files that any executor can read, so a lost executor costs
    only its own tasks.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def as_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The UTF-8 bytes of each text; a null text is empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def as_texts(column: pa.Array | pa.ChunkedArray) -> list[str]:
    """Each text; a null text is empty."""
    return [t or "" for t in column.to_pylist()]


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, encodes: bool = False) -> DataFrame:
    """Apply ``function`` to the Arrow batches of ``df``, one at a time.

    Spark uses a Python process for many tasks. Where ``function`` encodes texts, each task finds the
    encoder that the last one left there. Any other function frees its memory first.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not encodes:
            forget_encoders()
        for batch in batches:
            if batch.num_rows:
                yield function(batch)

    return df.mapInArrow(run, schema)


def unused_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` doesn't have."""
    taken = {c.lower() for c in df.columns}
    return stem if stem.lower() not in taken else f"{stem}_{uuid.uuid4().hex[:8]}"


def read_file_bytes(spark: SparkSession, path: str) -> bytes:
    """A small file's content, such as a tokenizer's, from a local path or any URI that Spark reads."""
    if "://" not in path:
        with open(path, "rb") as f:
            return f.read()
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])
