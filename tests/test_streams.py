"""Streams that are stopped while they write."""

import os

from pyspark.sql import functions as F

from paystar.session import local_path
from paystar.streaming import jobs
from tests.fixtures import record, records_df


def test_a_stop_in_the_first_batch_loses_nothing(spark, scratch):
    records_df(spark, [record(1, status=0), record(2), record(1), record(None)]).write.parquet(scratch + "/source")
    os.makedirs(local_path(scratch) + "/out/batch_id=0/_temporary")  # what a stop during the first write leaves
    os.makedirs(local_path(scratch) + "/star/kept/batch_id=0/_temporary")
    first = jobs.stream_dedup_by_id(spark, scratch + "/source", scratch + "/out", scratch + "/checkpoint")
    assert sorted((r.id, r.status) for r in first.collect()) == [(1, 0), (2, 1)]
    star = jobs.stream_star_ingest(spark, scratch + "/source", scratch + "/star", scratch + "/star-checkpoint")
    assert {r.table_name: r.n_rows for r in star.collect()} == {"payments_fact": 3, "user_dim": 3, "time_dim": 3, "invoice_dim": 0}


def test_a_replayed_batch_gives_the_same_rows(spark, scratch):
    out = scratch + "/kept"
    old, new = [record(i) for i in (5, 6, 900)], [record(i, status=2) for i in (4, 6, 7, 7)]
    jobs.write_first_arrivals(records_df(spark, old), out, 0, keep_without_id=False)
    for _ in range(2):
        kept = jobs.write_first_arrivals(records_df(spark, new), out, 1, keep_without_id=False)
        assert sorted(r.id for r in kept.collect()) == [4, 7]
    none = jobs.write_first_arrivals(records_df(spark, [record(None)]), out, 2, keep_without_id=True)
    assert none.count() == 1 and spark.read.parquet(out).where(F.col("id").isNotNull()).count() == 5
