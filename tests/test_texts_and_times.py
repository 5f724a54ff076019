"""Broken JSON and wall-clock times, over made-up records and corrupted texts."""

import json
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from paystar.functions.payload import complete_json
from paystar.operators import invoices, star, users
from paystar.plans import jobs
from paystar.sources.records import bind_record_schema, read_payment_records
from tests.fixtures import record, records_df

GOOD = '{"fees_payments":[{"fee_id":"1","amount":"2"}],"gifts":{"amount":"3"}}'
BROKEN = [GOOD[:-8], GOOD + " x", GOOD.replace('"', "'"), GOOD + GOOD, GOOD + "," + GOOD, GOOD + "],[" + GOOD, "1", "", "nul"]


def test_only_whole_values_are_complete(spark):
    texts = [(t,) for t in BROKEN[:6] + [GOOD, " " + GOOD + "\n", "[1] [2]", "[1]", "1,2"]]
    got = spark.createDataFrame(texts, "t string").select(complete_json(F.col("t")).isNotNull()).collect()
    assert [r[0] for r in got] == [False] * 6 + [True, True, False, True, False]


@pytest.fixture(params=["UTC", "Africa/Cairo"])
def zone(spark, request):
    usual = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield
    spark.conf.set("spark.sql.session.timeZone", usual)


def test_sessions_follow_the_clock_as_written(spark, zone):
    # clocks in Cairo went from 00:00 to 01:00 on 2023-04-28
    times = ["2023-04-27 23:50:00", "2023-04-28 00:10:00", "2023-04-28 00:40:00", "2023-04-28 01:10:00.500", "2023-04-28 01:20:00"]
    rows = [record(i, None, payer=5, created=t) for i, t in enumerate(times)]
    got = sorted((str(r.session_start), str(r.session_end), r.n_payments) for r in users.payment_sessions(records_df(spark, rows)).collect())
    assert got == [("2023-04-27 23:50:00", "2023-04-28 00:40:00", 3), ("2023-04-28 01:10:00.500000", "2023-04-28 01:20:00", 2)]


def test_fact_needs_one_shuffle_and_no_join(spark, small_dir):
    plan = star.payments_fact_build(bind_record_schema(read_payment_records(spark, small_dir)))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_payload_reports_match_plain_python(spark, small_dir):
    texts = [r.invoices for r in read_payment_records(spark, small_dir).select("invoices").collect()]

    def members(text):
        try:
            value = json.loads(text)
        except (TypeError, ValueError):
            return None
        return set(value) if isinstance(value, dict) else None

    want = Counter()
    for keys in map(members, texts):
        want.update([None] if keys is None else keys)
    assert {r.member_name: r.n_records for r in jobs.payload_member_counts(spark, small_dir).collect()} == want
    parsed = jobs.parse_invoices(spark, small_dir)
    assert parsed.count() == len(texts)
    fan = jobs.fanout_distribution(spark, small_dir)
    assert fan.count() > 0


def test_star_from_log_files_counts_every_element(spark, small_dir):
    got = {r.table_name: r for r in jobs.star_etl_from_log_files(spark, small_dir).collect()}
    inventory = jobs.log_document_inventory(spark, small_dir).agg(F.sum("n_accepted"), F.sum("n_rejected"), F.count_if(~F.col("readable"))).first()
    assert got["user_dim"].n_loaded + got["user_dim"].n_rejected == inventory[0]
    assert (got["rejected_records"].n_rejected, got["bad_files"].n_rejected) == (inventory[1], inventory[2])
