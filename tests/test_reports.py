"""Reports over current payments against plain-Python versions, and models against simple baselines."""

import json
import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from paystar.functions.dates import created_day
from paystar.operators import ml
from paystar.plans import jobs
from paystar.sources.records import read_payment_records
from paystar.streaming import jobs as streams
from tests.fixtures import record, records_df
from tests.payloads import lines_of

narrow = lambda x: float(np.float32(x))


def approx(x):
    return None if x is None else pytest.approx(x)


@pytest.fixture(scope="module")
def current(spark, small_dir):
    """Current payments with their clean currency and narrowed lines."""
    out = []
    for r in jobs.current_payments(spark, small_dir).collect():
        lines = [(kind, entity, None if amount is None else narrow(amount)) for kind, entity, amount in lines_of(r.invoices)]
        out.append((r, (r.currency_code or "").strip(" ").upper() or None, lines))
    return out


def by_key(df, n_keys):
    return {tuple(r)[:n_keys]: tuple(r)[n_keys:] for r in df.collect()}


def test_claims_gifts_and_fees(spark, small_dir, current):
    claims, gifts, fees, number_lines = defaultdict(list), defaultdict(list), defaultdict(list), Counter()
    for r, currency, lines in current:
        for kind, entity, amount in lines:
            if kind == "claim":
                claims[r.school_id, currency].append(amount)
            if kind == "gift" and amount is not None and r.status == 1:
                gifts[r.school_id, currency].append(amount)
    total = lambda amounts: approx(sum(a for a in amounts if a is not None)) if any(a is not None for a in amounts) else None
    assert by_key(jobs.claim_summary_by_school(spark, small_dir), 2) == {k: (len(v), v.count(None), total(v)) for k, v in claims.items()}
    assert by_key(jobs.gift_summary_by_school(spark, small_dir), 2) == {k: (len(v), total(v)) for k, v in gifts.items()}
    places = {r.id: (r.school_id, currency) for r, currency, _ in current}
    distinct = {(r.id, e, narrow(a)) for r in read_payment_records(spark, small_dir).collect() if r.id is not None
                for kind, e, a in lines_of(r.invoices) if kind == "fee" and e is not None and a is not None}
    for i, fee, amount in distinct:
        fees[*places[i], fee].append(amount)
    assert by_key(jobs.fee_revenue_by_fee(spark, small_dir), 3) == {k: (len(v), total(v)) for k, v in fees.items()}
    for r, _, _ in current:
        number_lines.update((r.id, n, a) for kind, n, a in lines_of(r.invoices) if kind == "invoice_number")
    assert number_lines and Counter(map(tuple, jobs.invoice_number_lines(spark, small_dir).collect())) == number_lines


def test_type_codes(spark, small_dir, current):
    payments, settled = defaultdict(set), defaultdict(set)

    def parsed(text, kind):
        try:
            value = json.loads(text or "")
        except ValueError:
            return kind()
        return value if isinstance(value, kind) else kind()

    for r, _, _ in current:
        status = parsed(r.types_status, dict)
        for code in parsed(r.types, list):
            payments[r.school_id, code].add(r.id)
            if isinstance(status.get(code), dict) and status[code].get("status") == 1:
                settled[r.school_id, code].add(r.id)
    assert by_key(jobs.type_code_mix_by_school(spark, small_dir), 2) == {k: (len(v), len(settled[k])) for k, v in payments.items()}


def test_estimates_keep_their_bounds(spark, small_dir, current):
    payers, n = defaultdict(set), Counter()
    for r in read_payment_records(spark, small_dir).where("school_id is not null").collect():
        n[r.school_id] += 1
        payers[r.school_id] |= {r.payment_user_id} - {None}
    got = by_key(jobs.approx_distinct_payers_by_school(spark, small_dir), 1)
    assert {s: v[0] for (s,), v in got.items()} == n and all(abs(got[s,][1] - len(p)) <= 0.05 * len(p) for s, p in payers.items())
    amounts = defaultdict(list)
    for r, currency, _ in current:
        if r.status == 1 and currency and r.total_amount is not None:
            amounts[currency].append(r.total_amount)
    got = by_key(jobs.approx_amount_quantiles_by_currency(spark, small_dir), 1)
    assert {c for c, in got} == set(amounts)
    for (currency,), (count, *quantiles) in got.items():
        ordered = sorted(amounts[currency])
        assert count == len(ordered)
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            first, last = ordered.index(value) + 1, count - ordered[::-1].index(value)
            assert first - 0.01 * count <= math.ceil(q * count) <= last + 0.01 * count
    lines = Counter(e for _, _, found in current for kind, e, _ in found if kind == "fee" and e is not None)
    assert {r.fee_id: r.n_lines_estimate for r in jobs.approx_top_fee_ids(spark, small_dir).collect()} == {f: c for f, c in lines.items() if c >= 0.01 * lines.total()}


def test_scan_reads_every_element_of_the_given_files(spark, small_dir):
    got, want = jobs.scan_json_multiline(spark, small_dir), 0
    for r in spark.read.parquet(small_dir + "/payment_log_docs.parquet").collect():
        try:
            want += len(json.loads(r.body.lstrip("﻿")))
        except ValueError:
            pass  # what is read of a file that is cut off is left open
    complete = got.where(F.col("_corrupt_record").isNull()) if "_corrupt_record" in got.columns else got
    assert complete.count() >= want > 0 and {"id", "total_amount", "created"} <= set(got.columns)


def test_late_records_are_dropped_by_the_watermark(spark, scratch):
    at = lambda hours: (datetime(2023, 3, 1) + timedelta(hours=hours)).strftime("%Y-%m-%d %H:%M:%S")
    slices = [[record(1, created=at(1), total=5.0), record(2, created=at(1.5), total=7.0), record(3, created=at(1), status=0)], [record(4, created=at(100))],
              [record(5, created=at(1), total=100.0), record(6, created=at(99), total=9.0)], [record(7, created=at(300))]]
    for rows in slices:
        records_df(spark, rows).write.mode("append").parquet(scratch + "/source")
        got = streams.stream_late_data_watermark(spark, scratch + "/source", scratch + "/out", scratch + "/checkpoint")
    hours = {r.window_start.strftime("%d %H"): (r.n_records, r.total_paid) for r in got.collect()}
    assert hours == {"01 01": (2, 12.0), "05 03": (1, 9.0), "05 04": (1, 100.0)}


def test_status_model_learns_what_there_is_to_learn(spark, data_root):
    def errors(current):
        """Mean squared errors on held-out payments: of the model, and of always giving the share of paid ones."""
        rows = ml.payment_status_model(current).collect()
        share = np.mean([r.actual_paid for r in rows])
        return np.mean([(r.p_paid - r.actual_paid) ** 2 for r in rows]), share * (1 - share)

    # made-up payments whose status mostly follows from the school
    known = records_df(spark, [record(i, school=i % 7, status=int((i * 37 % 100) < (90 if i % 7 < 4 else 15))) for i in range(2000)])
    model, constant = errors(known)
    assert model < 0.6 * constant
    # where nothing can be learned, it does no harm
    model, constant = errors(jobs.current_payments(spark, data_root + "/sf0.01"))
    assert model < 1.02 * constant


def test_forecast_beats_the_plain_mean(spark, data_root):
    counts = jobs.current_payments(spark, data_root + "/sf0.01").withColumn("day", created_day(F.col("created"))).where("day is not null and school_id is not null")
    last = counts.agg(F.max("day")).first()[0]
    cut = counts.where(F.col("day") <= F.lit(last - timedelta(days=30))).agg(F.max("day")).first()[0]
    forecast = {(r.school_id, r.day): r.forecast for r in ml.payment_volume_forecast(counts.where(F.col("day") <= F.lit(cut)).drop("day")).collect()}
    seen = Counter((r.school_id, r.day) for r in counts.select("school_id", "day").collect())
    schools = {s for s, _ in forecast}
    first = min(d for _, d in seen)
    mean = sum(n for (_, d), n in seen.items() if d <= cut) / (len(schools) * ((cut - first).days + 1))
    assert {d for _, d in forecast} == {cut + timedelta(days=i) for i in range(1, 31)}
    error = lambda guess: sum((guess(k) - seen.get(k, 0)) ** 2 for k in forecast)
    assert error(forecast.get) < error(lambda _: mean)
