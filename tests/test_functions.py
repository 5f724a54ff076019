import datetime as dt

from pyspark.sql import functions as F

from paystar.functions import created_day, created_ts, currency, money_from_text, normalize_email


def _one(spark, expr, values, ddl="s string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_money_narrows_to_float(spark):
    out = _one(spark, money_from_text, ["995.96", "1,500", "abc", " 12 ", "12f", "", None, "16777217", "1.5d", "n/a"])
    assert out[0] == 995.9600219726562
    assert out[1] is None and out[2] is None
    assert out[3] == 12.0 and out[4] == 12.0
    assert out[5] is None and out[6] is None
    assert out[7] == 16777216.0
    assert out[8] == 1.5 and out[9] is None


def test_created_day_rules(spark):
    vals = ["2023-03-07 08:59:54", "2024-02-29T23:59:59-05:00", "2023-02-30 00:00:00", "07/03/2023",
            "2023-09-27 10:05:18  ", "2023-01-05", None, "2023-1-05"]
    out = _one(spark, created_day, vals)
    assert out == [dt.date(2023, 3, 7), dt.date(2024, 2, 29), None, None, dt.date(2023, 9, 27),
                   dt.date(2023, 1, 5), None, None]


def test_created_ts_rules(spark):
    vals = ["2023-09-01T11:22:53.092252Z", "2022-09-05T16:19:45+03:00", "2023-01-05", "07/02/2024",
            "2023-02-28 99:99:99", " 2023-09-27 10:05:18  "]
    out = _one(spark, created_ts, vals)
    assert out[0] == dt.datetime(2023, 9, 1, 11, 22, 53, 92252)
    assert out[1] == dt.datetime(2022, 9, 5, 16, 19, 45)
    assert out[2] == dt.datetime(2023, 1, 5)
    assert out[3] is None and out[4] is None
    assert out[5] == dt.datetime(2023, 9, 27, 10, 5, 18)


def test_currency_and_email(spark):
    assert _one(spark, currency, [" sar", "EGP", "", None]) == ["SAR", "EGP", None, None]
    assert _one(spark, normalize_email, ["  A@B.COM ", "", None]) == ["a@b.com", None, None]
