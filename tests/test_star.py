from collections import Counter

from pyspark.sql import functions as F

from paystar.operators import contracts, invoices, star
from paystar.schemas import STAR_TABLES
from paystar.sources.records import bind_record_schema
from tests.fixtures import golden, record, records_df


def _fact(df, **kw):
    return star.payments_fact(bind_record_schema(df), **kw)


def test_golden_fact(spark):
    rows = _fact(golden(spark)).select("id", "total_amount", "fee_amount", "claim_amount", "gift_amount").collect()
    got = Counter(tuple(r) for r in rows)
    assert got == Counter([
        (1, 6955.0, None, 1500.0, 455.0), (1, 6955.0, None, 5000.0, 455.0),
        (14, 6500.0, 6500.0, None, None),
        (1004, 995.9600219726562, 260.0, 500.0, 35.0), (1004, 995.9600219726562, 260.0, None, 35.0),
    ])


def test_golden_invoice_dim(spark):
    rows = invoices.invoice_dim(bind_record_schema(golden(spark))).collect()
    got = {tuple(r) for r in rows}
    assert got == {
        (1, "claim", "1173", 1500.0), (1, "claim", "1171", 5000.0), (1, "gift", "1", 455.0),
        (14, "fee_payment", "194", 6500.0), (1004, "fee_payment", "298", 260.0),
        (1004, "claim", "1340", 500.0), (1004, "gift", "1004", 35.0),
    }


def test_golden_time_dim(spark):
    rows = star.time_dim(bind_record_schema(golden(spark))).collect()
    assert sorted((str(r.day), r.month, r.year, r.quarter) for r in rows) == [
        ("2023-03-07", 3, 2023, 1), ("2023-03-08", 3, 2023, 1), ("2023-08-30", 8, 2023, 3)]


# payloads with the number of fact rows and invoice lines each must give
EDGE = [
    (101, None, 1, 0),
    (102, "{bad", 1, 0),
    (103, '{"fees_payments":[],"claims":[]}', 1, 0),
    (104, '{"fees_payments":[{"fee_id":"1","amount":"1"},{"fee_id":"2","amount":"2"}],"claims":[{"claim_id":"3","amount":"3"},{"claim_id":"4","amount":"4"},{"claim_id":"5","amount":"5"}]}', 6, 5),
    (105, '{"fees_payments":[{"fee_id":"1","amount":"10"},{"fee_id":"1","amount":"10.0"}]}', 2, 1),
    (106, '{"fees_payments":[{"fee_id":"1","amount":"1,500"}]}', 1, 0),
    (107, '{"fees_payments":[{"amount":"10"}]}', 1, 0),
    (108, '{"gifts":{"amount":"5"}}', 1, 1),
    (109, '{"fees_payments":[{"fee_id":"007","amount":"1"},{"fee_id":"A7","amount":"1"}],"gifts":{"gift_id":"9","amount":"1"}}', 2, 3),
    (110, '{"claims":[{"claim_id":"1","amount":"16777216"},{"claim_id":"1","amount":"16777217"}]}', 2, 1),
    (111, '{"gifts":[],"fees_payments":[{"fee_id":"1","amount":"2"}]}', 1, 1),
    (113, '{"fees_payments":[{"fee_id":"1","amount":12}]}', 1, 1),
]


def test_payload_edge_cases(spark):
    df = records_df(spark, [record(i, inv) for i, inv, _, _ in EDGE])
    t = bind_record_schema(df)
    fact = Counter(r.id for r in star.payments_fact(t).collect())
    dim = Counter(r.id for r in invoices.invoice_dim(t).collect())
    for i, _, n_fact, n_dim in EDGE:
        assert fact[i] == n_fact, i
        assert dim.get(i, 0) == n_dim, i
    ids = {r.entity_id for r in invoices.invoice_dim(t).where("id = 109").collect()}
    assert ids == {"007", "A7", "109"}


def test_repeated_and_null_ids(spark):
    rows = [
        record(112, '{"fees_payments":[{"fee_id":"1","amount":"1"}]}'),
        record(112, '{"fees_payments":[{"fee_id":"2","amount":"2"}]}'),
        record(None, '{"fees_payments":[{"fee_id":"1","amount":"1"},{"fee_id":"2","amount":"2"}]}'),
    ]
    t = bind_record_schema(records_df(spark, rows))
    fact = star.payments_fact(t).collect()
    assert sum(1 for r in fact if r.id == 112) == 8  # k^2 x F with k = 2, F = 2
    nulls = [r for r in fact if r.id is None]
    assert len(nulls) == 1 and nulls[0].fee_amount is None and nulls[0].gift_amount is None
    assert invoices.invoice_dim(t).where("id = 112").count() == 2
    # the join path gives the same rows when the repeated ids are not broadcast
    joined = star.payments_fact(t, ).collect()
    assert Counter(map(tuple, joined)) == Counter(map(tuple, fact))


def test_in_place_equals_join_on_unique_ids(spark, small_dir):
    from paystar.operators.current import current_payments
    from paystar.sources.records import read_payment_records

    cur = bind_record_schema(current_payments(read_payment_records(spark, small_dir)))
    a = star.payments_fact(cur, assume_unique_id=True)
    b = star.payments_fact(cur, )
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_contract_violations_counts(spark):
    rows = [record(1, None, status=256, user=-1, email=None, created="07/03/2023"), record(2, None)]
    t = bind_record_schema(records_df(spark, rows))
    v = {(r.column_name, r.rule): r.n_rows
         for r in contracts.contract_violations(star.payments_fact_build(t), STAR_TABLES["payments_fact"]).collect()}
    assert v[("status", "range")] == 1 and v[("user_id", "range")] == 1 and v[("id", "not_null")] == 0
    assert ("fee_amount", "not_null") not in v and ("payment_order_id", "range") in v
    u = {(r.column_name, r.rule): r.n_rows
         for r in contracts.contract_violations(star.user_dim_build(t), STAR_TABLES["user_dim"]).collect()}
    assert u[("payment_email", "not_null")] == 1
    td = {(r.column_name, r.rule): r.n_rows
          for r in contracts.contract_violations(star.time_dim_build(t), STAR_TABLES["time_dim"]).collect()}
    assert td[("day", "not_null")] == 1


def test_conform_fails_on_overflow(spark):
    import pytest

    df = spark.createDataFrame([(1, 40000)], "id int, status int")
    from paystar.schemas import TableSpec
    from pyspark.sql import types as T

    spec = TableSpec("t", [("id", T.LongType()), ("status", T.ShortType())])
    with pytest.raises(Exception):
        star.conform_to_table(df, spec).collect()
    assert star.conform_to_table(df.withColumn("status", F.lit(3)), spec).first().status == 3


def test_apply_schema_fails_beyond_32_bits(spark):
    import pytest

    df = records_df(spark, [record(3_000_000_000, None)])
    with pytest.raises(Exception):
        bind_record_schema(df).collect()
