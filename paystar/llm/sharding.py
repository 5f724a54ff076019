"""A uniform random shuffle of a table into shards of exact size.

A communication matrix says how many rows each source sends to each shard. A uniform shuffle
makes its rows multivariate hypergeometric, so it is drawn first, by halving the set of
sources again and again. Then rows are permuted within their source, cut by the matrix,
exchanged, and permuted again within their shard. All random numbers are hashes, so a task that
runs again gives the same rows. Everything is a DataFrame expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once."""
    return F.transform(F.array(value), body)[0]


def hypergeometric(population: Column, marked: Column, drawn: Column, uniform: Column) -> Column:
    """How many of ``drawn`` items out of ``population`` are among the ``marked`` ones.

    The distribution is inverted at ``uniform``, from 0 to 1, walking from its mode up and then
    down. Terms beyond twelve standard deviations are below double precision.
    """

    def walk(v: Column) -> Column:
        n, k, d = v["population"], v["marked"], v["drawn"]
        mode = F.floor((d + 1) * (k + 1) / (n + 2))
        spread = F.ceil(12 * F.sqrt(d * (k / n) * ((n - k) / n) * ((n - d) / F.greatest(n - 1, F.lit(1.0))))) + 12
        low = F.greatest(F.lit(0), d - (n - k), mode - spread).cast("bigint")
        high = F.least(d, k, mode + spread).cast("bigint")
        up = F.when(high > mode, F.sequence(mode + 1, high)).otherwise(F.array().cast("array<bigint>"))
        down = F.when(low < mode, F.sequence(mode - 1, low, F.lit(-1).cast("bigint"))).otherwise(F.array().cast("array<bigint>"))
        return _let(F.struct(n.alias("n"), k.alias("k"), d.alias("d"), mode.alias("mode"), up.alias("up"), down.alias("down")), invert)

    def invert(v: Column) -> Column:
        n, k, d = v["n"], v["k"], v["d"]
        state = lambda w, total, pick: F.struct(w.alias("w"), total.alias("total"), pick.alias("pick"))
        one, none = F.lit(1.0), F.lit(None).cast("bigint")

        def rising(a: Column, x: Column) -> Column:
            return a["w"] * (k - x + 1) * (d - x + 1) / (x * (n - k - d + x))

        def falling(a: Column, x: Column) -> Column:
            return a["w"] * (x + 1) * (n - k - d + x + 1) / ((k - x) * (d - x))

        def pass_over(target: Column | None) -> Column:
            def step(ratio):
                def add(a: Column, x: Column) -> Column:
                    return _let(ratio(a, x), lambda w: state(
                        w, a["total"] + w,
                        none if target is None else F.coalesce(a["pick"], F.when(a["total"] + w > target, x))))
                return add

            start = state(one, one, none if target is None else F.when(one > target, v["mode"]))
            risen = F.aggregate(v["up"], start, step(rising))
            return _let(risen, lambda r: F.aggregate(v["down"], state(one, r["total"], r["pick"]), step(falling)))

        return _let(pass_over(None)["total"], lambda total: F.coalesce(pass_over(uniform * total)["pick"], v["mode"]))

    as_double = lambda c, name: c.cast("double").alias(name)
    return _let(F.struct(as_double(population, "population"), as_double(marked, "marked"), as_double(drawn, "drawn")), walk)


def _uniform(*parts: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def communication_matrix(sizes: DataFrame, levels: int, quotas: list[int], seed: int) -> DataFrame:
    """(source, upto): how many rows of each of 2^levels sources go to the shards up to each one.

    ``sizes`` has one row with an array ``sizes``, the row count of each source. ``quotas`` has
    the exact size of each shard, with the same sum.
    """
    total = lambda a: F.aggregate(a, F.lit(0).cast("bigint"), lambda s, x: s + x)
    nodes = sizes.select(F.lit(0).cast("bigint").alias("source"), "sizes", F.array(*(F.lit(q).cast("bigint") for q in quotas)).alias("quota"))
    for level in range(levels):
        half = 1 << (levels - level - 1)

        def deal(state: Column, shard: Column) -> Column:
            """Draw the left half's share of one shard; then the other shards share what is left."""
            quota = F.col("quota")[shard]
            share = F.when((state["rows"] > 0) & (quota > 0), hypergeometric(
                state["population"], quota, state["rows"], _uniform(F.lit(seed), F.lit(level), F.col("source"), shard))).otherwise(F.lit(0).cast("bigint"))
            return _let(share, lambda x: F.struct((state["population"] - quota).alias("population"), (state["rows"] - x).alias("rows"),
                                                  F.concat(state["out"], F.array(x)).alias("out")))

        left = F.slice("sizes", 1, half)
        start = F.struct(total(F.col("quota")).alias("population"), total(left).alias("rows"), F.array().cast("array<bigint>").alias("out"))
        drawn = nodes.withColumn("left", F.aggregate(F.sequence(F.lit(0), F.lit(len(quotas) - 1)), start, deal)["out"])
        side = lambda bit, sizes, quota: F.struct((F.col("source") * 2 + bit).alias("source"), sizes.alias("sizes"), quota.alias("quota"))
        nodes = drawn.select(F.explode(F.array(
            side(0, left, F.col("left")),
            side(1, F.slice("sizes", half + 1, half), F.zip_with("quota", "left", lambda q, x: q - x)))).alias("node")).select("node.*")
        if level == 8:
            nodes = nodes.repartition("source")
    running = lambda s, x: F.concat(s, F.array(F.coalesce(F.element_at(s, -1), F.lit(0).cast("bigint")) + x))
    return nodes.select("source", F.aggregate("quota", F.array().cast("array<bigint>"), lambda s, x: F.when(F.size(s) == 0, F.array(x)).otherwise(running(s, x))).alias("upto"))


def shuffle_into_shards(docs: DataFrame, n_shards: int = 16, key_cols: tuple[str, ...] = ("doc_id", "text"),
                        rows_per_task: int = 1_000_000, seed: int = 1) -> DataFrame:
    """The rows of ``docs`` with a ``shard`` from 0 and a gapless ``slot`` from 0 within it.

    Shard sizes differ by one row at most, and every arrangement is equally likely. Rows are told
    apart by ``key_cols``, which may hold nulls; which of several equal rows takes which place is
    left open. ``rows_per_task`` sets how finely sources and shards are divided. Columns of
    ``docs`` named ``shard`` or ``slot`` are replaced.
    """
    n_rows = docs.count()
    levels = max(8, math.ceil(math.log2(max(1, n_rows / rows_per_task))))
    blocks = max(16, math.ceil(n_rows / n_shards / rows_per_task))
    quotas = [n_rows // n_shards + (s < n_rows % n_shards) for s in range(n_shards)]
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot")]
    mark = F.xxhash64(F.lit(seed), *(F.col(f"`{c}`") for c in key_cols))
    rows = docs.select(mark.alias("mark"), F.struct(*kept).alias("doc")).withColumn("source", F.shiftrightunsigned("mark", 64 - levels))

    held = rows.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    sizes = (
        docs.sparkSession.range(1 << levels).withColumnRenamed("id", "source").join(held, "source", "left")
        .agg(F.array_sort(F.collect_list(F.struct("source", F.coalesce("n", F.lit(0).cast("bigint")).alias("n")))).alias("s"))
        .select(F.col("s.n").alias("sizes"))
    )
    matrix = communication_matrix(sizes, levels, quotas, seed)

    def dealt(some: DataFrame) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed + 1), "mark"), "mark"))
        return (
            some.withColumn("place", place).join(matrix, "source")
            .withColumn("shard", F.size(F.filter("upto", lambda x: x < F.col("place"))))
            .withColumn("block", F.pmod(F.xxhash64(F.lit(seed + 2), "mark"), F.lit(blocks)))
            .drop("source", "place", "upto")
        )

    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt(rows.select("mark", "source")).groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy(F.xxhash64(F.lit(seed + 3), "mark"), "mark"))
    return dealt(rows).withColumn("within", within).join(starts, ["shard", "block"]).select(
        "doc.*", "shard", (F.col("start") + F.col("within") - 1).alias("slot"))
