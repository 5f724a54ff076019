"""The payment mart against sums taken record by record in Python."""

import pytest

from paystar.plans import jobs, mart
from tests.fixtures import golden, record, records_df
from tests.payloads import lines_of

def test_totals_follow_from_the_payloads(spark, small_dir):
    current = {r.id: r for r in jobs.current_payments(spark, small_dir).collect()}
    got = jobs.payment_mart_build(spark, small_dir).collect()
    assert sorted(r.id for r in got) == sorted(current)
    kinds = ("fee", "claim", "gift", "invoice_number")
    for r in got:
        lines = lines_of(current[r.id].invoices)
        assert r.n_lines == len(lines) and (r.total_amount, r.status) == (current[r.id].total_amount, current[r.id].status)
        for kind in kinds:
            assert r[f"{kind}_total"] == pytest.approx(sum(a for k, _, a in lines if k == kind and a is not None))
    assert any(r.invoice_number_total for r in got)


def test_tables_have_keys_and_references(spark, scratch):
    extra = [record(2, '{"gifts":{"gift_id":"9"},"fees_payments":[{"fee_id":"1","amount":"3"},{"fee_id":"1","amount":"3"},null]}', user=None, payer=77, created="bad"), record(None)]
    tables = mart.build_mart(spark, golden(spark).unionByName(records_df(spark, extra)), scratch)
    lines = tables["lines"].collect()
    assert len({r.line_id for r in lines}) == len(lines) == 13
    assert {r.line_id for r in lines if r.payment_id == 2} == {"2-fee-1", "2-fee-2", "2-fee-3", "2-gift-1"}
    assert {r.user_id: (r.n_as_student, r.n_as_payer) for r in tables["users"].collect()}[77] == (0, 1)
    assert tables["days"].count() == 3 and mart.payment_totals(tables).count() == 4
    broken = {
        "users": tables["users"].where("user_id <> 77"), "days": tables["days"].unionByName(tables["days"]), "payments": tables["payments"].where("id <> 2"),
    }
    for name, table in broken.items():
        with pytest.raises(mart.BrokenReference):
            mart.check_references(tables | {name: table})
