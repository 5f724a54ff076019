"""Deliveries to schools against the current payments, school by school in Python."""

from collections import defaultdict

import pytest

from paystar.plans import deliveries, jobs
from paystar.session import join_path
from tests.fixtures import record, records_df
from tests.payloads import lines_of


def test_manifest_follows_from_the_current_payments(spark, small_dir):
    payments, total, lines = defaultdict(int), defaultdict(float), defaultdict(set)
    for r in jobs.current_payments(spark, small_dir).where("school_id is not null").collect():
        payments[r.school_id] += 1
        total[r.school_id] += r.total_amount or 0
        kept = {(k, r.id if k == "gift" else e, a) for k, e, a in lines_of(r.invoices) if k != "invoice_number" and a is not None}
        lines[r.school_id] |= {(r.id, *line) for line in kept if line[2] is not None and line[1] is not None}
    got = {r.school_id: r for r in jobs.school_deliveries(spark, small_dir).collect()}
    assert set(got) == set(payments) and len(got) > 1
    for school, r in got.items():
        assert (r.n_payments, r.n_lines) == (payments[school], len(lines[school]))
        assert r.control_total == pytest.approx(total[school])


def test_each_school_gets_its_own_rows(spark, scratch):
    fee = '{"fees_payments":[{"fee_id":"1","amount":"3"},{"fee_id":"1","amount":"3"}]}'
    rows = [record(1, fee, school=5), record(1, fee, school=5), record(2, None, total=None, school=6), record(3, fee, school=None), record(None, fee, school=7)]
    folder = join_path(scratch, "schools")
    manifest = deliveries.deliver_to_schools(spark, records_df(spark, rows), folder, join_path(scratch, "stage"))
    assert sorted(map(tuple, manifest.collect())) == [(5, 1, 1, 100.0), (6, 1, 0, 0.0)]
    own = spark.read.parquet(join_path(folder, "payments", "delivery=5"))
    assert [(r.id, r.school_id) for r in own.collect()] == [(1, 5)]
    assert not {"invoices", "log_file", "logged_at"} & set(own.columns)
    none = deliveries.deliver_to_schools(spark, records_df(spark, rows).limit(0), join_path(scratch, "none"), join_path(scratch, "stage"))
    assert none.count() == 0


def test_rows_of_another_school_are_noticed(spark):
    built = spark.createDataFrame([(5, 1), (6, 2)], "delivery bigint, id bigint")
    deliveries._check(built, built, "payments")
    with pytest.raises(deliveries.DeliveryDiffers):
        deliveries._check(built, spark.createDataFrame([(5, 2), (6, 1)], built.schema), "payments")
