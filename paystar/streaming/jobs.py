"""Streaming jobs: first-arrival dedup, hourly collections, watermarked hourly totals,
star ingest and JSON Lines ingest.

Exactly-once output comes from two mechanisms: file sinks commit through the stream's
metadata log, and ``foreachBatch`` sinks write each micro-batch to its own partition
(``batch_id=N``) with dynamic overwrite, so a batch replayed after a stop replaces its
own earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paystar.functions.dates import created_ts
from paystar.functions.text import currency
from paystar.plans.etl import BUILDERS
from paystar.plans.warehouse import clustered, read_table
from paystar.operators.star import conform_to_table, payments_fact_build
from paystar.schemas import PAYMENTS_FACT, RAW_RECORD_COLUMNS, STAR_TABLE_ORDER, STAR_TABLES
from paystar.session import join_path, path_exists
from paystar.sources.json_lines import QUARANTINE_COLUMNS, TYPED_COLUMNS
from paystar.sources.json_records import classify_lines
from paystar.sources.records import bind_record_schema


def read_stream(spark: SparkSession, source: str, schema: T.StructType) -> DataFrame:
    """Arriving Parquet files of a folder; each run takes all new ones."""
    return spark.readStream.schema(schema).parquet(source)


def run_available(writer) -> None:
    """Process everything that has arrived, then stop."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to its own partition; a replay replaces it."""
    (df.withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


# ------------------------------------------------------------ first arrival per id

_ORDER = ["logged_at", "log_file"] + [c for c in RAW_RECORD_COLUMNS if c not in ("logged_at", "log_file")]


def write_first_arrivals(batch: DataFrame, path: str, batch_id: int, keep_without_id: bool) -> DataFrame:
    """Store the batch's records whose id no earlier batch has stored, and return them as stored.

    The least row of an id wins by logged_at, log_file, then all columns, NULL lowest. The stored
    records are the memory of seen ids, and only those of earlier batches count, so that a batch
    replayed after a stop gives the same rows again. They are stored in the order of their ids, and only files
    whose range of ids meets the batch's are read.
    """
    spark, records = batch.sparkSession, batch.select(*RAW_RECORD_COLUMNS)
    rank = F.row_number().over(Window.partitionBy("id").orderBy(*_ORDER))
    firsts = records.where(F.col("id").isNotNull()).withColumn("_rank", rank).where("_rank = 1").drop("_rank")
    if path_exists(spark, path):
        least, most = batch.agg(F.min("id"), F.max("id")).first()
        # the schema is given, as a batch that was stopped may have left a folder without files
        stored = spark.read.schema(T.StructType([*records.schema.fields, T.StructField("batch_id", T.LongType())])).parquet(path)
        seen = stored.where((F.col("batch_id") < batch_id) & F.col("id").between(F.lit(least), F.lit(most))).select("id")
        firsts = firsts.join(seen, "id", "left_anti").select(*RAW_RECORD_COLUMNS)
    if keep_without_id:
        firsts = firsts.unionByName(records.where(F.col("id").isNull()))
    target = join_path(path, f"batch_id={batch_id}")
    clustered(firsts, ["id"]).write.mode("overwrite").parquet(target)
    return spark.read.schema(firsts.schema).parquet(target)


def stream_dedup_by_id(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """Pass each id through once; records without an id are dropped."""
    stream = read_stream(spark, source, _record_schema(spark, source))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_first_arrivals(batch, out, batch_id, keep_without_id=False)

    run_available(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))
    return spark.read.parquet(out).select(*RAW_RECORD_COLUMNS)


def _record_schema(spark: SparkSession, source: str) -> T.StructType:
    return spark.read.parquet(source).select(*RAW_RECORD_COLUMNS).schema


# ------------------------------------------------------------ hourly collections


def _hourly_rows(records: DataFrame) -> DataFrame:
    ts = created_ts(F.col("created"))
    return (
        records.where(F.col("status") == 1)
        .select(ts.alias("created_ts"), currency(F.col("currency_code")).alias("currency"), "total_amount")
        .where(F.col("created_ts").isNotNull())
    )


def stream_hourly_collections(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """Hourly paid totals per currency, all rows counted, late rows included.

    No watermark: every hour stays open, so a late record still updates its hour.
    Each micro-batch replaces the result table with the updated complete aggregate.
    """
    stream = read_stream(spark, source, _record_schema(spark, source))
    agg = (
        _hourly_rows(stream)
        .groupBy(F.window("created_ts", "1 hour").alias("hour"), "currency")
        .agg(F.count(F.lit(1)).alias("n_records"), F.sum("total_amount").alias("total_paid"))
        .select(F.col("hour.start").alias("window_start"), "currency", "n_records", "total_paid")
    )

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    run_available(
        agg.writeStream.outputMode("complete").foreachBatch(replace)
        .option("checkpointLocation", checkpoint)
    )
    return spark.read.parquet(out).select(
        F.col("window_start").cast("timestamp_ntz"), "currency", "n_records", "total_paid")


def stream_late_data_watermark(spark: SparkSession, source: str, out: str, checkpoint: str,
                               lateness: str = "2 days") -> DataFrame:
    """Hourly paid totals with a watermark: records more than ``lateness`` behind the
    latest creation time seen are dropped, and an hour is emitted once the watermark
    passes its end (append mode), after which its state is released."""
    stream = read_stream(spark, source, _record_schema(spark, source))
    rows = _hourly_rows(stream).withColumn("event_time", F.col("created_ts").cast("timestamp"))
    agg = (
        rows.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour"), "currency")
        .agg(F.count(F.lit(1)).alias("n_records"), F.sum("total_amount").alias("total_paid"))
        .select(F.col("window.start").alias("window_start"), "currency", "n_records", "total_paid")
    )
    run_available(
        agg.writeStream.format("parquet").option("path", out)
        .option("checkpointLocation", checkpoint).outputMode("append")
    )
    if not path_exists(spark, join_path(out, "_spark_metadata")):
        return spark.createDataFrame([], "window_start timestamp, currency string, n_records bigint, total_paid double")
    return spark.read.parquet(out)


# ------------------------------------------------------------ star ingest


def stream_star_ingest(spark: SparkSession, source: str, root: str, checkpoint: str) -> DataFrame:
    """First arrival of each id (NULL ids all kept) built into the four star tables.

    Each micro-batch's kept records are built alone and written per batch id, so a
    replayed batch replaces its rows. Rows are stored without a check of the column contracts.
    Returns (table_name, n_rows) of the final tables.
    """
    stream = read_stream(spark, source, _record_schema(spark, source))

    def write(batch: DataFrame, batch_id: int) -> None:
        kept = write_first_arrivals(batch, join_path(root, "kept"), batch_id, keep_without_id=True)
        typed = bind_record_schema(kept)
        for table in STAR_TABLE_ORDER:
            built = payments_fact_build(typed, assume_unique_id=True) if table == PAYMENTS_FACT.name else BUILDERS[table](typed, [])
            write_batch(conform_to_table(built, STAR_TABLES[table]), join_path(root, table), batch_id)

    run_available(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))
    counts = []
    for table in STAR_TABLE_ORDER:
        counts.append((table, read_table(spark, join_path(root, table), STAR_TABLES[table]).count()))
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")


# ------------------------------------------------------------ JSON Lines ingest


def stream_json_lines_ingest(spark: SparkSession, source: str, root: str, checkpoint: str) -> DataFrame:
    """Classify arriving log lines; accepted lines to the typed table, rejected lines
    to the quarantine, each batch written once per batch id."""
    schema = spark.read.parquet(source).schema
    stream = read_stream(spark, source, schema)

    def write(batch: DataFrame, batch_id: int) -> None:
        c = classify_lines(batch).persist()
        try:
            write_batch(c.where(F.col("outcome") == "accepted").select(*TYPED_COLUMNS),
                        join_path(root, "typed"), batch_id)
            write_batch(c.where(F.col("outcome") == "rejected").select(*QUARANTINE_COLUMNS),
                        join_path(root, "quarantine"), batch_id)
        finally:
            c.unpersist()

    run_available(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))
    return spark.read.parquet(join_path(root, "typed")).select(*TYPED_COLUMNS)
