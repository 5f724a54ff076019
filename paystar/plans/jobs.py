"""Entry points: each job reads the tables it needs from a data folder and returns a
DataFrame. Jobs that write keep their output in a fresh folder under the session's
checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.functions.text import currency
from paystar.operators import audits, contracts, current, graph, invoices, patterns, quality, revenue, star, stats, users
from paystar.plans import deliveries, etl, kept_reports, mart, merged_fact, reads
from paystar.plans import warehouse as wh_mod
from paystar.schemas import PAYMENTS_FACT, STAR_TABLE_ORDER, STAR_TABLES, USER_DIM
from paystar.session import fresh_dir, join_path, path_exists
from paystar.sources import jdbc, json_lines, log_files, log_schema, refused
from paystar.sources.records import bind_record_schema, read_payment_records, read_table

# ------------------------------------------------------------------ inputs


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_payment_records(spark, data_dir)


def typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return bind_record_schema(records(spark, data_dir))


def current_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return current.current_payments(records(spark, data_dir))


# ------------------------------------------------------------------ record binding


def apply_payment_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed(spark, data_dir)


def stage_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stage")
    wh_mod.stage_dataset(typed(spark, data_dir), root, "typed_records")
    # staging again under the same name replaces the copy
    return wh_mod.stage_dataset(typed(spark, data_dir), root, "typed_records")


# ------------------------------------------------------------------ payload and star


def parse_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return invoices.parse_invoices(records(spark, data_dir))


def all_fee_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return invoices.fee_lines(records(spark, data_dir)).select(
        F.col("id").cast("bigint").alias("id"), "fee_id", "fee_amount")


def all_claim_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return invoices.claim_lines(records(spark, data_dir)).select(
        F.col("id").cast("bigint").alias("id"), "claim_id", "claim_amount")


def extract_gift(spark: SparkSession, data_dir: str) -> DataFrame:
    return invoices.gift_amounts(records(spark, data_dir)).select(
        F.col("id").cast("bigint").alias("id"), "gift_amount")


def payments_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.payments_fact(typed(spark, data_dir))


def user_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.user_dim(typed(spark, data_dir))


def time_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.time_dim(typed(spark, data_dir))


def invoice_lines_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return invoices.invoice_lines(typed(spark, data_dir))


def invoice_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return invoices.invoice_dim(typed(spark, data_dir))


def contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = wh_mod.stage_dataset(typed(spark, data_dir), fresh_dir(spark, "stage"), "typed_records")
    parts = [
        contracts.contract_violations(etl.BUILDERS[name](t, []), STAR_TABLES[name])
        for name in STAR_TABLE_ORDER
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conform_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.conform_to_table(star.payments_fact_build(typed(spark, data_dir)), PAYMENTS_FACT)


def fanout_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.fanout_distribution(star.payments_fact_build(typed(spark, data_dir)))


# ------------------------------------------------------------------ warehouse


def write_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    path = join_path(fresh_dir(spark, "sorted"), "invoice_dim")
    spec = STAR_TABLES["invoice_dim"]
    wh_mod.write_sorted(invoices.invoice_dim(typed(spark, data_dir)), spec, path, mode="overwrite")
    return wh_mod.read_table(spark, path, spec)


def append_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    path = join_path(fresh_dir(spark, "append"), "user_dim")
    built = star.user_dim_build(typed(spark, data_dir))
    in_2023 = F.coalesce(F.col("created").startswith("2023"), F.lit(False))
    reverse = list(reversed(built.columns))
    for batch in (built.where(in_2023), built.where(~in_2023), built.limit(0)):
        wh_mod.append_by_name(batch.select(*reverse), USER_DIM, path)
    return wh_mod.read_table(spark, path, USER_DIM)


def star_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "star")
    return etl.star_etl_run(spark, records(spark, data_dir), join_path(root, "warehouse"), root)


def create_star_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare the star tables, load all records into them, and describe every stored column."""
    root = fresh_dir(spark, "star")
    wh = wh_mod.Warehouse(spark, join_path(root, "warehouse"))
    for name in STAR_TABLE_ORDER:
        wh_mod.create_table(spark, wh.path(name), STAR_TABLES[name])
    etl.star_etl_run(spark, records(spark, data_dir), wh.root, root)
    described = [wh_mod.describe_table(spark, wh.path(name), STAR_TABLES[name]) for name in STAR_TABLE_ORDER]
    return spark.createDataFrame([row for rows in described for row in rows], wh_mod.DESCRIPTION_SCHEMA)


_LOADED: dict[tuple[str, str], str] = {}


def stored_warehouse(spark: SparkSession, data_dir: str) -> wh_mod.Warehouse:
    """The warehouse one star_etl_run leaves over the folder's records (built once per
    application and folder, then read by the scans and lookups)."""
    key = (spark.sparkContext.applicationId, data_dir)
    root = _LOADED.get(key)
    if root is None or not path_exists(spark, root):
        run = fresh_dir(spark, "star")
        root = join_path(run, "warehouse")
        etl.star_etl_run(spark, records(spark, data_dir), root, run).collect()
        _LOADED[key] = root
    return wh_mod.Warehouse(spark, root)


def list_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reads.list_table(stored_warehouse(spark, data_dir), "payments_fact")


def list_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return reads.list_table(stored_warehouse(spark, data_dir), "user_dim")


def list_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return reads.list_table(stored_warehouse(spark, data_dir), "invoice_dim")


def list_time_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return reads.list_table(stored_warehouse(spark, data_dir), "time_dim")


def _sample_key(df: DataFrame, column: str) -> int:
    """The lookup key used by the registered lookups: the smallest non-negative key."""
    row = df.where(F.col(column) >= 0).agg(F.min(column)).first()
    return int(row[0]) if row[0] is not None else 0


def payment_by_id(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    wh = stored_warehouse(spark, data_dir)
    k = _sample_key(records(spark, data_dir), "id") if k is None else k
    return reads.payment_by_id(wh, k)


def user_by_id(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    wh = stored_warehouse(spark, data_dir)
    k = _sample_key(records(spark, data_dir), "user_id") if k is None else k
    return reads.user_by_id(wh, k)


def invoice_by_id(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    wh = stored_warehouse(spark, data_dir)
    k = _sample_key(records(spark, data_dir), "id") if k is None else k
    return reads.invoice_by_id(wh, k)


def star_etl_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "restart")
    return etl.star_etl_restart(spark, records(spark, data_dir), root)


def incremental_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "incremental")
    return etl.incremental_log_load(spark, records(spark, data_dir), root)


def payments_upsert_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the records in two batches split at the median logging time."""
    recs = records(spark, data_dir)
    path = join_path(fresh_dir(spark, "upsert"), "payments_fact")
    split = F.lit(recs.agg(F.percentile_approx("logged_at", 0.5)).first()[0])
    for batch in (recs.where(F.col("logged_at") < split), recs.where(F.coalesce(F.col("logged_at") >= split, F.lit(True)))):
        merged_fact.upsert_payments(spark, batch, path)
    return merged_fact.read_fact(spark, path)


def sql_database_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the conformed fact to an embedded database and read it back in id ranges."""
    fact = star.payments_fact(typed(spark, data_dir))
    url = jdbc.derby_url(join_path(fresh_dir(spark, "jdbc"), "db"))
    jdbc.append_jdbc(fact, url, "payments_fact")
    back = jdbc.read_jdbc_ranges(spark, url, "payments_fact", "id", num_partitions=8)
    back = back.toDF(*[c.lower() for c in back.columns])
    return star.conform_to_table(back, PAYMENTS_FACT)


def payment_mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analysis mart and join it to one row per payment."""
    return mart.payment_totals(mart.build_mart(spark, records(spark, data_dir), fresh_dir(spark, "mart")))


def school_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each school's own payments and lines, and return the manifest."""
    root = fresh_dir(spark, "deliveries")
    return deliveries.deliver_to_schools(spark, records(spark, data_dir), join_path(root, "schools"), join_path(root, "stage"))


def revenue_report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the revenue report up to date in two updates, and return the log of its changes."""
    recs, root = records(spark, data_dir), fresh_dir(spark, "revenue")
    middle = recs.agg(F.percentile_approx("logged_at", 0.5)).first()[0]
    for known in (recs.where(F.to_date("logged_at") <= F.to_date(F.lit(middle))), recs):
        kept_reports.update_revenue_report(spark, known, root)
    return kept_reports.revenue_changes(spark, root)


# ------------------------------------------------------------------ log ingest


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payment_log_lines")


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payment_log_docs")


def json_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "lines")
    json_lines.ingest_lines(_lines(spark, data_dir), root)
    return json_lines.accepted_records(spark, root)


def rejected_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "lines")
    json_lines.ingest_lines(_lines(spark, data_dir), root)
    return json_lines.quarantined_lines(spark, root)


def log_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return json_lines.log_file_inventory(_lines(spark, data_dir))


def _log_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = join_path(fresh_dir(spark, "logs"), "files")
    log_files.write_log_bodies(_docs(spark, data_dir), folder)
    return log_files.read_log_folder(spark, folder)


def json_log_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted records; bad files and rejected elements are stored beside them with their text."""
    bound = log_files.bind_log_bodies(_log_folder(spark, data_dir))
    path = join_path(fresh_dir(spark, "logs"), "bound")
    # written once, split by outcome: the typed table is the accepted partition
    outcome = F.when(~F.col("readable"), "bad_file").otherwise(F.coalesce("outcome", F.lit("empty_file")))
    bound.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(path)
    typed_path = join_path(path, "outcome=accepted")
    if not path_exists(spark, typed_path):
        return log_files.accepted_from_bound(bound.limit(0))
    return spark.read.parquet(typed_path).select(*log_files.TYPED_COLUMNS)


def scan_json_multiline(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = join_path(fresh_dir(spark, "logs"), "files")
    log_files.write_log_bodies(_docs(spark, data_dir), folder)
    return log_files.scan_log_folder(spark, folder)


def log_document_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_files.log_document_inventory(_docs(spark, data_dir))


def refused_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused files and array elements as they were written, kept as a table."""
    return wh_mod.stage_dataset(refused.refused_log_records(_docs(spark, data_dir)), fresh_dir(spark, "logs"), "refused")


def log_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_schema.log_schema_drift(_lines(spark, data_dir), _docs(spark, data_dir))


def star_etl_from_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "star_logs")
    bound = log_files.bind_log_bodies(_log_folder(spark, data_dir))
    bound_path = join_path(root, "bound")
    bound.write.parquet(bound_path)
    bound = spark.read.parquet(bound_path)
    recs = bound.where(F.col("outcome") == "accepted")
    loaded = etl.star_etl_run(spark, recs, join_path(root, "warehouse"), root)
    summary = bound.agg(
        F.count_distinct(F.when(~F.col("readable"), F.col("log_file"))).alias("bad"),
        F.count_if(F.col("outcome") == "rejected").alias("rejected"),
    ).first()
    extra = spark.createDataFrame(
        [("bad_files", 0, int(summary["bad"])), ("rejected_records", 0, int(summary["rejected"]))],
        etl.LOAD_RESULT_SCHEMA)
    return loaded.unionByName(extra)


# ------------------------------------------------------------------ versions and quality


def current_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_of(spark, data_dir)


def duplicate_payment_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_payment_ids(records(spark, data_dir))


def exact_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.exact_duplicate_records(records(spark, data_dir))


def status_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.status_corrections(records(spark, data_dir))


def shared_payment_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.shared_payment_order_ids(records(spark, data_dir))


def invalid_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invalid_emails(records(spark, data_dir))


def created_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.created_parse_failures(records(spark, data_dir))


def late_arrivals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrivals_by_day(records(spark, data_dir))


def payload_member_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.payload_member_counts(records(spark, data_dir))


def payload_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.payload_reconciliation(current_of(spark, data_dir))


def invoice_number_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invoice_number_lines(current_of(spark, data_dir))


def types_status_unpacked(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.types_status_unpacked(current_of(spark, data_dir))


def type_code_mix_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_of(spark, data_dir)
    unpacked = quality.types_status_unpacked(cur)
    return quality.type_code_mix_by_school(unpacked.join(cur.select("id", "school_id"), "id"))


# ------------------------------------------------------------------ revenue


def revenue_by_school_semester(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_by_school_semester(current_of(spark, data_dir))


def daily_collections_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.daily_collections_by_currency(current_of(spark, data_dir))


def monthly_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.monthly_revenue_rollup(current_of(spark, data_dir))


def quarterly_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.quarterly_cube(current_of(spark, data_dir))


def top_schools_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.top_schools_by_revenue(current_of(spark, data_dir))


def top_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.top_payers(current_of(spark, data_dir))


def sponsor_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.sponsor_payments(current_of(spark, data_dir))


def fee_revenue_by_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    dim = invoices.invoice_dim(typed(spark, data_dir))
    return revenue.fee_revenue_by_fee(dim, current_of(spark, data_dir))


def claim_summary_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_of(spark, data_dir).withColumn("currency", currency(F.col("currency_code")))
    claims = invoices.claim_lines(cur, keys=["id", "school_id", "currency"])
    return revenue.claim_summary_by_school(claims)


def gift_summary_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_of(spark, data_dir)
    gifts = invoices.gift_amounts(cur, keys=["id", "school_id", "currency_code", "status"])
    return revenue.gift_summary_by_school(gifts)


def payment_status_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.payment_status_by_school(current_of(spark, data_dir))


def semester_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.semester_calendar(current_of(spark, data_dir))


def hourly_payment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.hourly_payment_profile(current_of(spark, data_dir))


def school_currency_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.school_currency_conflicts(current_of(spark, data_dir))


def semester_payer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.semester_payer_retention(current_of(spark, data_dir))


# ------------------------------------------------------------------ finance reviews


def monthly_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.monthly_close_restatement(records(spark, data_dir))


def payer_concentration_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.payer_concentration_by_school(current_of(spark, data_dir))


def repeated_fee_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.repeated_fee_payments(current_of(spark, data_dir))


def pseudonymised_export(spark: SparkSession, data_dir: str, secret: str = "example-secret") -> DataFrame:
    """Write the shareable copy of the payments and read it back; set a secret of your own."""
    path = join_path(fresh_dir(spark, "export"), "payments")
    audits.pseudonymised_payments(current_of(spark, data_dir), secret).write.parquet(path)
    return spark.read.parquet(path)


def outstanding_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.outstanding_fees(current_of(spark, data_dir))


# ------------------------------------------------------------------ patterns


def fees_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.fees_bought_together(current_of(spark, data_dir))


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.column_dependencies(current_of(spark, data_dir))


def collection_breaks_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.collection_breaks_by_school(current_of(spark, data_dir))


def payer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.payer_identities(records(spark, data_dir))


# ------------------------------------------------------------------ users and payers


def user_payment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.user_payment_history(current_of(spark, data_dir))


def first_and_last_payment_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.first_and_last_payment_per_user(current_of(spark, data_dir))


def payer_email_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.payer_email_history(records(spark, data_dir))


def latest_payer_email(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.latest_payer_email(records(spark, data_dir))


def email_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.email_domain_counts(records(spark, data_dir))


def payment_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.payment_sessions(current_of(spark, data_dir))


def payer_student_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.payer_student_components(records(spark, data_dir))


# ------------------------------------------------------------------ statistics


def amount_outliers_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.amount_outliers_by_school(current_of(spark, data_dir))


def approx_distinct_payers_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_distinct_payers_by_school(records(spark, data_dir))


def approx_amount_quantiles_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_amount_quantiles_by_currency(current_of(spark, data_dir))


def approx_top_fee_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_top_fee_ids(invoices.fee_lines(current_of(spark, data_dir)))


# ------------------------------------------------------------------ models


def payment_status_model(spark: SparkSession, data_dir: str) -> DataFrame:
    from paystar.operators import ml

    return ml.payment_status_model(current_of(spark, data_dir))


def payment_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    from paystar.operators import ml

    return ml.payment_volume_forecast(current_of(spark, data_dir))
