"""Repeated fees, log fields and the shareable copy against plain Python."""

import json
from datetime import datetime
from paystar.operators.current import current_payments
from paystar.plans import jobs


def test_export_depends_on_the_secret_and_holds_no_raw_ids(spark, small_dir):
    a = jobs.pseudonymised_export(spark, small_dir)
    b = jobs.pseudonymised_export(spark, small_dir, "another")
    assert not {"id", "user_id", "payment_user_id", "payment_email", "created"} & set(a.columns)
    assert a.join(b, "payment_key").count() == 0
    assert a.select("payment_key").distinct().count() == a.count() == jobs.current_payments(spark, small_dir).count()
