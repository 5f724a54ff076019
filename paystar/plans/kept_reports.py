"""The revenue report, kept up to date by each day's records instead of being computed anew.

A new record of a payment takes back what the payment last added to the report and adds what it is worth now. So an
update reads the new records and the last state of the payments, not the whole log. Every change is logged by day
and group.

An update takes up all days that are new since the last one, as one batch. A batch counts once its totals
are written, which is its last step. The next update repeats a batch that was stopped before that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.functions.text import currency
from paystar.operators.current import current_payments
from paystar.session import join_path, list_names, path_exists

GROUP = ["school_id", "semester_id", "currency"]
_GROUP = "school_id bigint, semester_id bigint, currency string"
_SUMS = "n bigint, n_valued bigint, amount decimal(38,6)"
_SCHEMAS = {
    "states": f"id bigint, log_day date, paid boolean, {_GROUP}, amount decimal(28,6)",
    "moves": f"log_day date, {_GROUP}, n_entered bigint, n_left bigint, {_SUMS}",
    "changes": f"log_day date, {_GROUP}, n_entered bigint, n_left bigint, n_payments bigint, total_paid double",
    "totals": f"{_GROUP}, {_SUMS}",
}


def _n_batches(spark: SparkSession, root: str) -> int:
    """How many batches are complete."""
    folder = join_path(root, "totals")
    return sum(path_exists(spark, join_path(folder, name, "_SUCCESS")) for name in list_names(spark, folder))


def _stored(spark: SparkSession, root: str, kind: str, first: int, last: int) -> DataFrame:
    """The rows of the batches from ``first`` up to, but not including, ``last``, with their ``batch``."""
    schema = _SCHEMAS[kind] + ", batch int"
    if first == last:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(join_path(root, kind)).where(F.col("batch").between(first, last - 1))


def _daily_states(records: DataFrame) -> DataFrame:
    """The newest record of each payment on each day that brought one, as it counts in the report."""
    newest = current_payments(records.withColumn("log_day", F.to_date("logged_at")), ["id", "log_day"])
    return newest.select("id", "log_day", F.coalesce(F.col("status") == 1, F.lit(False)).alias("paid"), "school_id", "semester_id",
                         currency(F.col("currency_code")).alias("currency"), F.col("total_amount").cast("decimal(28,6)").alias("amount"))


def _moves(states: DataFrame, known: DataFrame) -> DataFrame:
    """By day and group: how many payments entered and left, and what that adds to the group's sums.

    ``states`` has the new states of payments, and ``known`` the last one that each of them had before.
    """
    worth = F.when(F.col("paid"), F.struct(*GROUP, "amount"))
    before = F.lag("worth").over(Window.partitionBy("id").orderBy("log_day"))
    changed = (
        states.withColumn("new", F.lit(True)).unionByName(known.withColumn("new", F.lit(False)))
        .withColumn("worth", worth).withColumn("before", before).where(F.col("new") & ~F.col("worth").eqNullSafe(F.col("before")))
    )
    sides = F.array(F.struct(F.lit(-1).alias("n"), F.col("before").alias("w")), F.struct(F.lit(1).alias("n"), F.col("worth").alias("w")))
    moved = changed.select("log_day", F.inline(F.filter(sides, lambda s: s["w"].isNotNull()))).select("log_day", "n", "w.*")
    valued = F.when(F.col("amount").isNotNull(), F.col("n"))
    return moved.groupBy("log_day", *GROUP).agg(
        F.count_if(F.col("n") > 0).alias("n_entered"), F.count_if(F.col("n") < 0).alias("n_left"), F.sum("n").alias("n"),
        F.coalesce(F.sum(valued), F.lit(0)).alias("n_valued"), F.coalesce(F.sum(F.col("amount") * F.col("n")), F.lit(0)).cast("decimal(38,6)").alias("amount"))


def _paid_total() -> Column:
    return F.when(F.col("n_valued") > 0, F.round("amount", 2).cast("double")).alias("total_paid")


def update_revenue_report(spark: SparkSession, records: DataFrame, root: str) -> None:
    """Take up the records of all days after the last one that the report under ``root`` holds.

    Records without an id are left out. A record that arrives with the date of a day already taken up is too late for this report.
    """
    batch = _n_batches(spark, root)

    def store(kind: str, rows: DataFrame) -> DataFrame:
        rows.write.mode("overwrite").parquet(join_path(root, kind, f"batch={batch}"))
        return _stored(spark, root, kind, batch, batch + 1).drop("batch")

    old_states = _stored(spark, root, "states", 0, batch)
    last_day = old_states.agg(F.max("log_day")).first()[0]
    fresh = records.where("id is not null and logged_at is not null")
    fresh = fresh if last_day is None else fresh.where(F.to_date("logged_at") > F.lit(last_day))
    if fresh.isEmpty():
        return
    states = store("states", _daily_states(fresh))
    newest = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("log_day")))
    known = old_states.join(states.select("id").distinct(), "id", "left_semi").withColumn("place", newest).where("place = 1").drop("place", "batch")
    moves = store("moves", _moves(states, known))
    start = _stored(spark, root, "totals", max(0, batch - 1), batch).drop("batch")
    every = moves.unionByName(start, allowMissingColumns=True)
    so_far = Window.partitionBy(*GROUP).orderBy(F.col("log_day").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    running = every.select("log_day", *GROUP, "n_entered", "n_left", *(F.sum(c).over(so_far).alias(c) for c in ("n", "n_valued", "amount")))
    store("changes", running.where("log_day is not null").select("log_day", *GROUP, "n_entered", "n_left", F.col("n").alias("n_payments"), _paid_total()))
    store("totals", every.groupBy(*GROUP).agg(*(F.sum(c).alias(c) for c in ("n", "n_valued", "amount"))).withColumn("amount", F.col("amount").cast("decimal(38,6)")))


def revenue_changes(spark: SparkSession, root: str) -> DataFrame:
    """(log_day, group, n_entered, n_left, n_payments, total_paid) for every day and group that a payment entered or left.

    The last two tell what the group holds after that day.
    """
    return _stored(spark, root, "changes", 0, _n_batches(spark, root)).drop("batch")


def revenue_report(spark: SparkSession, root: str) -> DataFrame:
    """(group, n_payments, total_paid) for every group with paid payments, as of the last day taken up."""
    n = _n_batches(spark, root)
    return _stored(spark, root, "totals", max(0, n - 1), n).where("n > 0").select(*GROUP, F.col("n").alias("n_payments"), _paid_total())
