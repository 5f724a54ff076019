import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paystar.operators import star
from paystar.plans import etl, warehouse
from paystar.schemas import STAR_TABLES, USER_DIM
from paystar.session import local_path
from paystar.sources.records import bind_record_schema, read_payment_records
from tests.fixtures import golden, record, records_df


def test_append_by_name_and_empty_batch(spark, scratch):
    path = scratch + "/user_dim"
    built = star.user_dim_build(bind_record_schema(golden(spark)))
    rev = list(reversed(built.columns))
    assert warehouse.append_by_name(built.select(*rev), USER_DIM, path)
    files = set(glob.glob(local_path(path) + "/*.parquet"))
    assert not warehouse.append_by_name(built.limit(0).select(*rev), USER_DIM, path)
    assert set(glob.glob(local_path(path) + "/*.parquet")) == files
    warehouse.append_by_name(built, USER_DIM, path)
    back = warehouse.read_table(spark, path, USER_DIM).collect()
    assert len(back) == 6 and Counter(r.user_id for r in back)[596031205] == 2
    assert back[0].payment_email.endswith("example.com")


def test_write_sorted_ranges(spark, scratch, small_dir):
    from paystar.operators.invoices import invoice_dim

    spec = STAR_TABLES["invoice_dim"]
    dim = invoice_dim(bind_record_schema(read_payment_records(spark, small_dir)))
    path = scratch + "/invoice_dim"
    warehouse.write_sorted(dim, spec, path, mode="overwrite", n_files=4)
    per_file = (spark.read.parquet(path).withColumn("f", F.input_file_name())
                .groupBy("f").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).orderBy("lo").collect())
    assert len(per_file) > 1
    for a, b in zip(per_file, per_file[1:]):
        assert a.hi <= b.lo
    for f in glob.glob(local_path(path) + "/*.parquet"):
        rows = [(r.id, r.type) for r in spark.read.parquet(f).collect()]
        assert rows == sorted(rows)
    assert warehouse.read_table(spark, path, spec).exceptAll(dim).isEmpty()


def test_star_etl_run_counts_and_rejects(spark, scratch):
    rows = [record(1, '{"fees_payments":[{"fee_id":"1","amount":"2"}]}'),
            record(2, None, status=256, user=-1, email=None)]
    out = {r.table_name: (r.n_loaded, r.n_rejected)
           for r in etl.star_etl_run(spark, records_df(spark, rows), scratch + "/wh", scratch).collect()}
    assert out == {"payments_fact": (1, 1), "user_dim": (1, 1), "time_dim": (2, 0), "invoice_dim": (1, 0)}
    wh = warehouse.Warehouse(spark, scratch + "/wh")
    rejects = wh.read_rejects().collect()
    assert {r.table_name for r in rejects} == {"payments_fact", "user_dim"}
    assert wh.read("payments_fact").first().status == 1


def _by_table(df):
    return {r.table_name: (r.n_loaded, r.n_rejected) for r in df.collect()}


def test_restart_after_any_step_equals_clean_run(spark, small_dir):
    from paystar.session import fresh_dir

    recs = read_payment_records(spark, small_dir)
    clean_root = fresh_dir(spark, "clean")
    clean = _by_table(etl.star_etl_restart(spark, recs, clean_root))
    steps = ["staged", "payments_fact:built", "time_dim:recorded", "invoice_dim:stored"]
    for stop_at in steps:
        root = fresh_dir(spark, "restart")

        def hook(step, stop_at=stop_at):
            if step == stop_at:
                raise etl.StopRequested(step)

        with pytest.raises(etl.StopRequested):
            etl.star_etl_restart(spark, recs, root, on_step=hook)
        again = _by_table(etl.star_etl_restart(spark, recs, root))
        assert again == clean, stop_at
        wh = warehouse.Warehouse(spark, root + "/warehouse")
        for table, (n_loaded, _) in clean.items():
            assert wh.read(table).count() == n_loaded
    # a finished run started again changes nothing
    assert _by_table(etl.star_etl_restart(spark, recs, clean_root)) == clean


def test_restart_builds_each_file_alone(spark, scratch):
    rows = [record(5, '{"fees_payments":[{"fee_id":"1","amount":"1"}]}', log_file="a"),
            record(5, '{"fees_payments":[{"fee_id":"2","amount":"2"}]}', log_file="b")]
    out = _by_table(etl.star_etl_restart(spark, records_df(spark, rows), scratch))
    assert out["payments_fact"] == (2, 0)  # no pairing across files
    assert out["invoice_dim"] == (2, 0)


def test_incremental_skips_loaded_files(spark, scratch, small_dir):
    recs = read_payment_records(spark, small_dir)
    first = etl.incremental_log_load(spark, recs, scratch)
    again = etl.incremental_log_load(spark, recs, scratch)
    assert Counter(tuple(r) for r in first.collect()) == Counter(tuple(r) for r in again.collect())
    wh = warehouse.Warehouse(spark, scratch + "/warehouse")
    totals = first.groupBy("table_name").agg(F.sum("n_loaded").alias("n")).collect()
    for r in totals:
        assert wh.read(r.table_name).count() == r.n
    n_records = recs.count()
    t = {r.table_name: r for r in first.groupBy("table_name").agg(
        F.sum(F.col("n_loaded") + F.col("n_rejected")).alias("n")).collect()}
    assert t["user_dim"].n == n_records


def test_upsert_keeps_the_newest_record_whatever_the_order(spark, scratch):
    from datetime import datetime

    from paystar.plans.merged_fact import read_fact, upsert_payments

    two_fees = '{"fees_payments":[{"fee_id":"1","amount":"1"},{"fee_id":"2","amount":"2"}]}'
    batches = [
        [record(7, two_fees, status=0, logged_at=datetime(2023, 1, 1)), record(8, None, logged_at=datetime(2023, 1, 1)), record(None, None)],
        [record(7, '{"claims":[{"claim_id":"1","amount":"5"}]}', status=1, logged_at=datetime(2023, 2, 1))],
        [record(8, two_fees, status=2, logged_at=datetime(2022, 1, 1)), record(9, two_fees, status=2, logged_at=datetime(2022, 1, 1))],
    ]
    for i, order in enumerate((batches, batches[::-1])):
        for share in (0, 100):  # merged after every batch, and never after the first
            path = f"{scratch}/{i}-{share}"
            for batch in order:
                upsert_payments(spark, records_df(spark, batch), path, merge_share=share)
            os.makedirs(local_path(path) + "/changes/number=3/_temporary")  # what a stopped batch leaves
            rows = read_fact(spark, path).collect()
            assert sorted((r.id, r.status, r.fee_amount or 0, r.claim_amount) for r in rows) == [(7, 1, 0, 5.0), (8, 1, 0, None), (9, 2, 1.0, None), (9, 2, 2.0, None)]


def test_upsert_bounds_the_records_that_one_task_sorts(spark, scratch, small_dir):
    from paystar.plans.merged_fact import read_fact, upsert_payments

    recs = read_payment_records(spark, small_dir)
    results = []
    for name, task_rows in (("one", 10**9), ("many", 100)):
        upsert_payments(spark, recs, f"{scratch}/{name}", task_rows=task_rows)
        results.append(Counter(map(tuple, read_fact(spark, f"{scratch}/{name}").collect())))
    assert results[0] == results[1]
    files = spark.read.parquet(f"{scratch}/many/changes/number=0").inputFiles()
    assert len(files) > recs.count() / 200


def test_incremental_pairs_ids_within_a_day(spark, scratch):
    from datetime import datetime

    day = datetime(2023, 5, 1, 10, 0, 0)
    rows = [record(9, '{"fees_payments":[{"fee_id":"1","amount":"1"}]}', log_file="a", logged_at=day),
            record(9, '{"fees_payments":[{"fee_id":"2","amount":"2"}]}', log_file="b", logged_at=day),
            record(9, '{"fees_payments":[{"fee_id":"3","amount":"3"}]}', log_file="c",
                   logged_at=datetime(2023, 5, 2, 10, 0, 0))]
    out = {(str(r.load_day), r.table_name): r.n_loaded
           for r in etl.incremental_log_load(spark, records_df(spark, rows), scratch).collect()}
    assert out[("2023-05-01", "payments_fact")] == 8  # two records of one day pair up
    assert out[("2023-05-02", "payments_fact")] == 1
    assert out[("2023-05-01", "invoice_dim")] == 2


def test_a_half_written_list_of_files_loses_no_record(spark, scratch, small_dir):
    recs = read_payment_records(spark, small_dir)
    files = sorted(r.log_file for r in recs.select("log_file").distinct().collect())[:8]
    recs = recs.where(F.col("log_file").isin(files))
    early = recs.where(F.col("log_file") < files[len(files) // 2])
    for load in (etl.star_etl_restart, etl.incremental_log_load):
        clean_root, root = f"{scratch}/{load.__name__}/clean", f"{scratch}/{load.__name__}/stopped"
        for r in (clean_root, root):
            load(spark, early, r).collect()

        def stop(step):
            if step == "staged":
                raise etl.StopRequested(step)

        with pytest.raises(etl.StopRequested):
            load(spark, recs, root, on_step=stop)
        os.remove(local_path(root) + "/_files/batch=1/_SUCCESS")  # as if the list itself had not been finished
        want = sorted(map(str, load(spark, recs, clean_root).collect()))
        assert sorted(map(str, load(spark, recs, root).collect())) == want
        stored = [warehouse.Warehouse(spark, r + "/warehouse").read("user_dim") for r in (root, clean_root)]
        assert stored[0].exceptAll(stored[1]).isEmpty() and stored[0].count() == stored[1].count()
