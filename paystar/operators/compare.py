"""Comparing two tables row by row, where equal rows may occur more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_differences(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Each different row that one table holds more often, with ``n_missing`` and ``n_surplus`` copies in ``stored``.

    Rows compare whole, with NULL equal to NULL. Copies are counted before the shuffle, so a row that
    fills much of a table stays small.
    """
    columns = expected.columns
    both = expected.withColumn("_copies", F.lit(1)).unionByName(stored.select(*columns).withColumn("_copies", F.lit(-1)))
    lacking = F.sum("_copies")
    return (
        both.groupBy(*columns).agg(F.greatest(lacking, F.lit(0)).alias("n_missing"), F.greatest(-lacking, F.lit(0)).alias("n_surplus"))
        .where("n_missing > 0 or n_surplus > 0")
    )


def digest_sums(columns: list[str]) -> list[Column]:
    """Aggregates that are equal for equal rows, whatever their order: the number of rows and two sums of their hashes."""
    columns = sorted(columns)
    # hashes skip NULL, so that NULL and its neighbour's value could change places unnoticed
    row = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    sums = [F.sum(F.xxhash64(F.lit(seed), *row).cast("decimal(38,0)")).alias(f"sum_{seed}") for seed in (1, 2)]
    return [F.count(F.lit(1)).alias("n_rows"), *sums]


def table_digest(table: DataFrame) -> tuple:
    """The number of rows of a table and two sums of their hashes."""
    return tuple(table.agg(*digest_sums(table.columns)).first())
