"""Patterns in the payment log against plain-Python versions over all current payments."""

import math
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest
from paystar.plans import jobs
from paystar.schemas import RECORD_COLUMNS


@pytest.fixture(scope="module")
def current(spark, small_dir):
    return jobs.current_payments(spark, small_dir).collect()


@pytest.fixture(scope="module")
def fees(spark, small_dir):
    """{payment id: [(fee id, amount)]} of current payments."""
    from paystar.operators.invoices import fee_lines

    out = defaultdict(list)
    for r in fee_lines(jobs.current_payments(spark, small_dir)).collect():
        if r.fee_id is not None:
            out[r.id].append((r.fee_id, r.fee_amount))
    return out


def frequent_sets(baskets, least, percent):
    counts, holders = Counter(), Counter()
    for basket in baskets:
        holders.update(basket)
        counts.update(s for k in range(2, len(basket) + 1) for s in combinations(sorted(basket), k))
    n = len(baskets)
    expected = lambda s: n * math.prod(holders[f] / n for f in s)
    return {s: (c, n, pytest.approx(c / expected(s))) for s, c in counts.items() if c >= least and c * 100 >= n * percent}


def test_outstanding_fees(spark, small_dir, current, fees):
    groups = defaultdict(list)
    for r in current:
        if (r.user_id or 0) > 0 and r.school_id is not None and r.semester_id is not None and r.status in (0, 1):
            for fee in {f for f, _ in fees[r.id]}:
                groups[r.user_id, r.school_id, r.semester_id, fee].append(r)
    want = {}
    for key, payments in groups.items():
        if all(p.status == 0 for p in payments):
            last = max(payments, key=lambda p: (p.logged_at, p.id))
            amounts = {a for f, a in fees[last.id] if f == key[3] and a is not None}
            want[key] = (len(payments), last.id, (last.currency_code or "").strip().upper() or None, pytest.approx(sum(amounts)) if amounts else None)
    assert want and {tuple(r)[:4]: tuple(r)[4:] for r in jobs.outstanding_fees(spark, small_dir).collect()} == want


def test_column_dependencies(spark, small_dir, current):
    got = {(r.determinant, r.dependent): tuple(r)[2:] for r in jobs.column_dependencies(spark, small_dir).collect()}
    names = [c for c in RECORD_COLUMNS if c != "id"]
    assert got.keys() == set(permutations(names, 2))
    for (a, b), counts in got.items():
        values = defaultdict(Counter)
        for r in current:
            if r[a] is not None and r[b] is not None:
                values[r[a]][r[b]] += 1
        assert counts == (sum(c.total() for c in values.values()), len(values), sum(c.total() - max(c.values()) for c in values.values()))


def test_collection_breaks(spark, small_dir):
    from paystar.functions.dates import created_day

    paid = jobs.current_payments(spark, small_dir).where("status = 1 and school_id is not null")
    rows = [(r.school_id, r.day) for r in paid.select("school_id", created_day(paid.created).alias("day")).collect() if r.day]
    days, total, per_day = sorted({d for _, d in rows}), len(rows), Counter(d for _, d in rows)
    got = {r.school_id: r for r in jobs.collection_breaks_by_school(spark, small_dir).collect()}
    assert got.keys() == {s for s, _ in rows}
    for school, r in got.items():
        own = Counter(d for s, d in rows if s == school)
        best, mine, every = None, 0, 0
        for day in days:
            mine, every = mine + own[day], every + per_day[day]
            gap = abs(mine * total - every * own.total())
            if best is None or gap > best[0]:
                best = gap, day, mine / own.total() - every / total, mine / every, (own.total() - mine) / (total - every) if total > every else None
        assert (r.n_payments, r.break_day) == (own.total(), best[1])
        assert (r.deviation, r.share_before, r.share_after) == tuple(map(pytest.approx, best[2:4])) + (pytest.approx(best[4]) if best[4] is not None else None,)
