"""Repair and compaction of stored star tables, also when they are stopped or disturbed."""

import glob
from collections import Counter

import pytest

from paystar.operators.compare import row_differences, table_digest
from paystar.plans import etl, versions
from paystar.plans.warehouse import Warehouse
from paystar.schemas import STAR_TABLE_ORDER, STAR_TABLES
from paystar.session import local_path
from paystar.sources.records import read_payment_records
from tests.fixtures import golden, record, records_df


def contents(wh):
    return {t: Counter(map(str, wh.read(t).collect())) for t in STAR_TABLE_ORDER}


@pytest.fixture
def loaded(spark, scratch):
    """(records, warehouse) after one load that holds equal rows and rejected ones."""
    twice = [record(7, '{"fees_payments":[{"fee_id":"1","amount":"2"},{"fee_id":"1","amount":"2"}]}')] * 2
    records = golden(spark).unionByName(records_df(spark, [*twice, record(8, None, status=256, user=-1, email=None), record(None)]))
    etl.star_etl_run(spark, records, scratch + "/wh", scratch + "/load")
    return records, Warehouse(spark, scratch + "/wh")


def test_repair_restores_one_clean_load(spark, scratch, loaded):
    records, wh = loaded
    clean = contents(wh)
    etl.star_etl_run(spark, records.where("id >= 7"), wh.root, scratch + "/load")  # loaded once more in part
    wh.read("time_dim").limit(0).write.mode("overwrite").parquet(wh.path("time_dim"))  # all rows lost
    damaged = contents(wh)
    got = {r.table_name: r for r in versions.repair_star_tables(spark, records, wh.root, scratch + "/work").collect()}
    assert contents(wh) == clean != damaged
    for table, r in got.items():
        assert r.n_missing == (clean[table] - damaged[table]).total() and r.n_surplus == (damaged[table] - clean[table]).total()
        assert r.n_rows == clean[table].total() == damaged[table].total() + r.n_missing - r.n_surplus
    assert got["time_dim"].n_missing and got["payments_fact"].n_surplus
    paths = [wh.path(t) for t in STAR_TABLE_ORDER]
    again = versions.repair_star_tables(spark, records, wh.root, scratch + "/work").collect()
    assert all(r.n_missing == r.n_surplus == 0 for r in again) and paths == [wh.path(t) for t in STAR_TABLE_ORDER]
    # later loads go on with the repaired tables
    etl.star_etl_run(spark, golden(spark), wh.root, scratch + "/load")
    assert contents(wh)["user_dim"].total() == clean["user_dim"].total() + 3


def test_a_stopped_rewrite_leaves_the_old_table(spark, scratch, loaded, monkeypatch):
    records, wh = loaded
    etl.star_etl_run(spark, records, wh.root, scratch + "/load")
    before = contents(wh)

    def stop(*_):
        raise etl.StopRequested

    with monkeypatch.context() as m:
        m.setattr(versions, "create_marker", stop)
        with pytest.raises(etl.StopRequested):
            versions.repair_star_tables(spark, records, wh.root, scratch + "/work")
        with pytest.raises(etl.StopRequested):
            versions.compact_star_tables(spark, wh.root)
    assert contents(wh) == before
    assert len(versions.superseded(wh)) == 2  # what the stopped jobs wrote
    got = {r.table_name: r for r in versions.compact_star_tables(spark, wh.root).collect()}
    assert contents(wh) == before
    assert all(got[t].n_rows == before[t].total() and got[t].n_files_after <= got[t].n_files_before for t in STAR_TABLE_ORDER)
    assert len(versions.superseded(wh)) == 6 and not set(versions.superseded(wh)) & {wh.path(t) for t in STAR_TABLE_ORDER}


def test_a_load_during_a_rewrite_is_noticed(spark, scratch, loaded):
    records, wh = loaded
    rewrite = versions.Rewrite(wh, STAR_TABLES["user_dim"])
    rewrite.write(wh.read("user_dim"))
    etl.star_etl_run(spark, golden(spark), wh.root, scratch + "/load")
    before = contents(wh)
    with pytest.raises(versions.TableChanged):
        rewrite.publish()
    assert contents(wh) == before


def test_compacted_files_are_sorted_and_apart(spark, scratch, small_dir):
    records = read_payment_records(spark, small_dir)
    wh = Warehouse(spark, scratch + "/wh")
    for part in range(3):
        etl.star_etl_run(spark, records.where(f"coalesce(id, 0) % 3 = {part}"), wh.root, scratch + "/load")
    before = contents(wh)
    got = {r.table_name: r for r in versions.compact_star_tables(spark, wh.root, file_bytes=8000).collect()}
    assert contents(wh) == before
    for table, spec in STAR_TABLES.items():
        files = glob.glob(local_path(wh.path(table)) + "/*.parquet")
        assert len(files) == got[table].n_files_after <= got[table].n_files_before
        for f in files:
            keys = [tuple(r) for r in spark.read.parquet(f).select(*spec.sort_key).collect()]
            assert keys == sorted(keys)


def test_compaction_bounds_the_rows_that_one_task_sorts(spark, scratch, small_dir):
    records = read_payment_records(spark, small_dir)
    wh = Warehouse(spark, scratch + "/wh")
    for part in range(3):
        etl.star_etl_run(spark, records.where(f"coalesce(id, 0) % 3 = {part}"), wh.root, scratch + "/load")
    before = contents(wh)
    got = versions.compact_star_tables(spark, wh.root, file_rows=300).collect()
    assert contents(wh) == before
    assert all(1 < r.n_files_after <= r.n_files_before for r in got)


def test_repair_builds_each_table_once(spark, scratch, loaded):
    """The compared and the published rows both come from one stored build."""
    records, wh = loaded
    for r in versions.repair_star_tables(spark, records, wh.root, scratch + "/work").collect():
        assert spark.read.parquet(f"{scratch}/work/built/{r.table_name}").count() == r.n_rows


def test_no_tables(spark, scratch):
    assert all(r.n_rows == r.n_files_before == 0 for r in versions.compact_star_tables(spark, scratch + "/none").collect())


def test_differences_and_digests(spark):
    a = spark.createDataFrame([(1, None), (1, None), (None, 1), (2, 2)], "x int, y int")
    b = spark.createDataFrame([(None, 1), (1, None), (None, 1), (2, 2)], "x int, y int")
    assert sorted(map(str, row_differences(a, b).collect())) == ["Row(x=1, y=None, n_missing=1, n_surplus=0)", "Row(x=None, y=1, n_missing=0, n_surplus=1)"]
    assert table_digest(a) != table_digest(b) and table_digest(a) == table_digest(a.select("y", "x").repartition(3))
