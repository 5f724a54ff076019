"""The revenue report kept up to date day by day, against the report computed anew for each day."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from paystar.operators.current import current_payments
from paystar.operators.revenue import revenue_by_school_semester
from paystar.plans import kept_reports
from paystar.sources.records import read_payment_records
from tests.fixtures import record, records_df

GROUP = kept_reports.GROUP


def cents(rows):
    return {tuple(r[c] for c in GROUP): (r.n_payments, None if r.total_paid is None else round(r.total_paid, 2)) for r in rows}


def test_each_day_equals_the_report_of_that_day(spark, scratch):
    at = lambda day, hour=9: datetime(2023, 3, day, hour)
    rows = [
        record(1, total=10.5, logged_at=at(1)), record(2, total=None, logged_at=at(1)), record(3, status=0, logged_at=at(1)), record(None, logged_at=at(1)),
        record(1, total=10.5, logged_at=at(2)),  # delivered again
        record(3, status=1, total=0.1, logged_at=at(2)), record(3, status=1, total=0.2, logged_at=at(2, 12)),
        record(1, total=11.0, logged_at=at(3)), record(4, school=None, cur=" usd ", logged_at=at(3)),
        record(2, status=0, logged_at=at(4)), record(1, total=11.0, school=9, logged_at=at(4)), record(3, status=2, logged_at=at(4)), record(1, total=10.5, logged_at=at(5)),
    ]
    records = records_df(spark, rows)
    for split in ([1, 2, 3, 4, 5], [2, 5], [5]):
        root = f"{scratch}/{len(split)}"
        for day in split:
            kept_reports.update_revenue_report(spark, records.where(F.col("logged_at") < at(1) + timedelta(days=day)), root)
        log = sorted(kept_reports.revenue_changes(spark, root).collect(), key=lambda r: r.log_day)
        known = {}
        for day in range(1, 6):
            today = [r for r in log if r.log_day.day == day]
            known |= cents(today)
            want = cents(revenue_by_school_semester(current_payments(records.where(F.col("logged_at") < at(1) + timedelta(days=day)))).collect())
            assert {k: v for k, v in known.items() if v[0]} == want
        moves = {(r.log_day.day, r.school_id): (r.n_entered, r.n_left) for r in log}
        assert moves == {(1, 51547): (2, 0), (2, 51547): (1, 0), (3, 51547): (1, 1), (3, None): (1, 0), (4, 51547): (0, 3), (4, 9): (1, 0), (5, 9): (0, 1), (5, 51547): (1, 0)}
        assert cents(kept_reports.revenue_report(spark, root).collect()) == want


def test_stops_and_repeated_updates_change_nothing(spark, scratch, small_dir, monkeypatch):
    records = read_payment_records(spark, small_dir)
    early = records.where(F.to_date("logged_at") <= "2023-06-30")
    kept_reports.update_revenue_report(spark, records, scratch + "/once")
    want = sorted(map(str, kept_reports.revenue_changes(spark, scratch + "/once").collect()))
    root = scratch + "/stopped"
    kept_reports.update_revenue_report(spark, early, root)
    for stop_at in ("states", "moves", "changes"):
        stored = kept_reports._stored

        def stop(spark, path, kind, first, last, stop_at=stop_at, stored=stored):
            if kind == stop_at and first == 1:
                raise InterruptedError
            return stored(spark, path, kind, first, last)

        with monkeypatch.context() as m:
            m.setattr(kept_reports, "_stored", stop)
            with pytest.raises(InterruptedError):
                kept_reports.update_revenue_report(spark, records, root)
    for _ in range(2):
        kept_reports.update_revenue_report(spark, records, root)
        assert sorted(map(str, kept_reports.revenue_changes(spark, root).collect())) == want
    fresh = cents(revenue_by_school_semester(current_payments(records)).collect())
    assert cents(kept_reports.revenue_report(spark, root).collect()) == fresh
