"""Column contracts of the star tables.

Two rules, from each table's spec: ``not_null`` for every required column, and ``range``
for every integer column (non-NULL values below 0, or above the column's unsigned bound).
``contract_violations`` counts breaking rows per (table, column, rule) in one aggregate
per table; ``broken_rules`` tags each row for the load, so a row breaking any rule can
be routed to the rejects table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystar.schemas import TableSpec


def rules(spec: TableSpec) -> list[tuple[str, str, Column]]:
    """(column, rule, predicate that is true when the row breaks the rule)."""
    out = []
    for name in spec.column_names:
        c = F.col(name)
        if name not in spec.nullable:
            out.append((name, "not_null", c.isNull()))
        if name in spec.ranges:
            hi = spec.ranges[name]
            out.append((name, "range", c.isNotNull() & ((c < F.lit(0)) | (c > F.lit(hi)))))
    return out


def contract_violations(built: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per (column, rule) of the table with the number of rows breaking it."""
    rs = rules(spec)
    counts = built.agg(*[
        F.count_if(pred).alias(f"r{i}") for i, (_, _, pred) in enumerate(rs)
    ])
    stack = F.explode(F.array(*[
        F.struct(
            F.lit(spec.name).alias("table_name"),
            F.lit(col).alias("column_name"),
            F.lit(rule).alias("rule"),
            F.col(f"r{i}").cast("bigint").alias("n_rows"),
        )
        for i, (col, rule, _) in enumerate(rs)
    ])).alias("v")
    return counts.select(stack).select("v.*")


def broken_rules(spec: TableSpec) -> Column:
    """Array of 'column:rule' names that a row breaks (empty when the row passes)."""
    tags = [F.when(pred, F.lit(f"{col}:{rule}")) for col, rule, pred in rules(spec)]
    return F.filter(F.array(*tags), lambda x: x.isNotNull())
