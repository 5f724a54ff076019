"""Loads that stop, go on and meet new files, over made-up records."""

from datetime import datetime

import pytest

from paystar.plans import etl, jobs, warehouse
from paystar.schemas import STAR_TABLE_ORDER, USER_DIM
from paystar.session import fresh_dir, path_exists
from tests.fixtures import record, records_df

FEE = '{"fees_payments":[{"fee_id":"%s","amount":"1"}]}'
DAY = datetime(2023, 5, 1, 10)


def _rows(*files):
    return [record(i, FEE % i, log_file=f, logged_at=DAY) for i, f in enumerate(files)]


def _stop_at(step):
    def hook(now):
        if now == step:
            raise etl.StopRequested(now)
    return hook


def _stored(spark, root):
    wh = warehouse.Warehouse(spark, root + "/warehouse")
    return {t: sorted(map(str, wh.read(t).collect())) for t in STAR_TABLE_ORDER}


@pytest.mark.parametrize("load", [etl.star_etl_restart, etl.incremental_log_load])
def test_file_that_arrives_after_a_stop_is_loaded_once(spark, load):
    before, after = records_df(spark, _rows("a", "b")), records_df(spark, _rows("a", "b", "c"))
    clean = fresh_dir(spark, "clean")
    load(spark, after, clean)
    for step in ("listed", "user_dim:stored", "invoice_dim:recorded"):
        root = fresh_dir(spark, "stopped")
        with pytest.raises(etl.StopRequested):
            load(spark, before, root, on_step=_stop_at(step))
        got = load(spark, after, root).collect()
        assert _stored(spark, root) == _stored(spark, clean), step
        assert sum(r.n_loaded for r in got) == 12


def test_tables_without_rows_are_reported(spark, scratch):
    rows = records_df(spark, [record(1, None, log_file="a", logged_at=DAY)])
    assert {r.table_name: r.n_loaded for r in etl.star_etl_restart(spark, rows, scratch + "/a").collect()}["invoice_dim"] == 0
    assert len(etl.incremental_log_load(spark, rows, scratch + "/b").collect()) == 4
    assert len(etl.star_etl_restart(spark, rows.limit(0), scratch + "/c").collect()) == 4


def test_paths_are_looked_up_where_spark_looks(spark, scratch):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    usual = conf.get("fs.defaultFS")
    (spark.createDataFrame([(1, 2, "a@b", "2023-01-01")], "user_id bigint, payment_user_id bigint, payment_email string, created string")
     .write.parquet(scratch + "/mounted/users"))
    conf.set("fs.viewfs.mounttable.tests.link./mounted", "file://" + scratch.removeprefix("file:") + "/mounted")
    conf.set("fs.defaultFS", "viewfs://tests/")
    try:
        assert path_exists(spark, "/mounted/users") and not path_exists(spark, "/mounted/nothing")
        assert warehouse.read_table(spark, "/mounted/users", USER_DIM).count() == 1
    finally:
        conf.set("fs.defaultFS", usual)


def test_stored_columns_are_described(spark, small_dir):
    got = jobs.create_star_tables(spark, small_dir).collect()
    assert [r.column_name for r in got if r.table_name == "user_dim"] == ["user_id", "payment_user_id", "payment_email", "created"]
    assert len(got) == 26 and {r.data_type for r in got} == {"bigint", "string", "double", "smallint", "int", "date"}
    assert all(r.n_nulls == 0 for r in got if not r.nullable)
    assert {r.column_name for r in got if r.nullable} == {"fee_amount", "claim_amount", "gift_amount", "payment_order_id"}


def test_lookups_and_database_round_trip(spark, small_dir):
    everything = jobs.list_payments(spark, small_dir).collect()
    k = min(r.id for r in everything)
    assert sorted(map(str, jobs.payment_by_id(spark, small_dir, k).collect())) == sorted(str(r) for r in everything if r.id == k)
    users = jobs.list_users(spark, small_dir).collect()
    u = min(r.user_id for r in users)
    assert jobs.user_by_id(spark, small_dir, u).count() == sum(r.user_id == u for r in users)
    lines = jobs.list_invoices(spark, small_dir).collect()
    assert jobs.invoice_by_id(spark, small_dir, lines[0].id).count() == sum(r.id == lines[0].id for r in lines)
    for lookup in (jobs.payment_by_id, jobs.user_by_id, jobs.invoice_by_id):
        assert lookup(spark, small_dir, 2**40).count() == 0
    back, fact = jobs.sql_database_roundtrip(spark, small_dir), jobs.payments_fact(spark, small_dir)
    assert back.exceptAll(fact).isEmpty() and back.count() == fact.count()
