"""The fact table and invoice dimension against a plain-Python rebuild of their rules,
over the dirty copy of the tables (nulls, repeated records, broken payloads)."""

import json
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from paystar.operators import invoices, star
from paystar.sources.records import bind_record_schema, read_payment_records

_DEC = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)[fFdD]?$")


def money(text):
    if text is None:
        return None
    t = str(text).strip()
    if not _DEC.match(t):
        return None
    return float(np.float32(float(t.rstrip("fFdD"))))


def payload(text):
    try:
        p = json.loads(text)
    except (TypeError, ValueError):
        return {}
    if not isinstance(p, dict):
        return {}

    def lines(name, id_name):
        v = p.get(name)
        if not isinstance(v, list) or not all(isinstance(e, dict) for e in v):
            return None
        return [(None if e.get(id_name) is None else str(e.get(id_name)), e.get("amount")) for e in v]

    g = p.get("gifts")
    return {"fees": lines("fees_payments", "fee_id"), "claims": lines("claims", "claim_id"),
            "gift": g if isinstance(g, dict) else None}


@pytest.fixture(scope="module")
def odd(spark, data_root):
    path = os.path.join(data_root, "odd") if os.path.isdir(os.path.join(data_root, "odd")) \
        else os.path.join(data_root, "..", "odd")
    return read_payment_records(spark, path)


def test_fact_matches_python(spark, odd):
    rows = odd.collect()
    groups = defaultdict(list)
    for r in rows:
        if r.id is not None:
            groups[r.id].append(r)
    want = Counter()
    for r in rows:
        total = float(np.float32(r.total_amount)) if r.total_amount is not None else None
        if r.id is None:
            want[(None, total, None, None, None)] += 1
            continue
        g = groups[r.id]
        parsed = [payload(x.invoices) for x in g]
        fees = [money(a) for p in parsed for _, a in (p.get("fees") or [])] or [None]
        claims = [money(a) for p in parsed for _, a in (p.get("claims") or [])] or [None]
        gifts = [money(p["gift"].get("amount")) if p.get("gift") else None for p in parsed]
        for f in fees:
            for c in claims:
                for gi in gifts:
                    want[(r.id, total, f, c, gi)] += 1
    got = Counter(
        tuple(x) for x in star.payments_fact(bind_record_schema(odd))
        .select("id", "total_amount", "fee_amount", "claim_amount", "gift_amount").collect())
    assert got == want


def test_invoice_dim_matches_python(spark, odd):
    want = set()
    for r in odd.collect():
        if r.id is None:
            continue
        p = payload(r.invoices)
        for kind, key in (("fee_payment", "fees"), ("claim", "claims")):
            for line_id, amount in p.get(key) or []:
                if line_id is not None and money(amount) is not None:
                    want.add((r.id, kind, line_id, money(amount)))
        if p.get("gift") and money(p["gift"].get("amount")) is not None:
            want.add((r.id, "gift", str(r.id), money(p["gift"].get("amount"))))
    got = [tuple(x) for x in invoices.invoice_dim(bind_record_schema(odd)).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want
