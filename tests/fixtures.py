"""Small payment records for the tests. Emails are made up; the golden rows keep the ids and amounts of real sample payloads."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from paystar.schemas import RAW_RECORD_COLUMNS

RAW_DDL = (
    "id bigint, total_amount double, status bigint, invoices string, types string, meta_data string, "
    "types_status string, payment_type_id bigint, user_id bigint, payment_user_id bigint, "
    "payment_email string, school_id bigint, semester_id bigint, payment_order_id bigint, "
    "currency_code string, created string, log_file string, logged_at timestamp_ntz"
)


def record(id, invoices=None, total=100.0, status=1, user=10, payer=10, email="a@example.com",
           school=51547, semester=22932, order=1, cur="SAR", created="2023-03-07 08:59:54",
           log_file="f1.json", logged_at=datetime(2023, 3, 7, 9, 0, 0), types='["101"]',
           types_status='{"101":{"status":1}}', ptype=9):
    inv = invoices if (invoices is None or isinstance(invoices, str)) else json.dumps(invoices)
    return (id, total, status, inv, types, None, types_status, ptype, user, payer, email, school,
            semester, order, cur, created, log_file, logged_at)


def records_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RAW_DDL).select(*RAW_RECORD_COLUMNS)


def golden(spark: SparkSession) -> DataFrame:
    """Three payments: claims and a gift; one fee; a fee, two claims (one without amount),
    a gift and an undeclared member."""
    rows = [
        record(1, {"claims": [{"claim_id": "1173", "amount": "1500"}, {"claim_id": "1171", "amount": "5000"}],
                   "gifts": {"gift_id": "4", "amount": "455"}},
               total=6955.0, user=596031205, payer=596031208, created="2023-03-07 08:59:54"),
        record(14, {"fees_payments": [{"fee_id": "194", "amount": "6500"}]},
               total=6500.0, user=596673222, payer=596018220, email="b@example.com", cur="EGP",
               created="2023-03-08 08:26:43"),
        record(1004, {"fees_payments": [{"fee_id": "298", "amount": "260"}],
                      "claims": [{"claim_id": "1340", "amount": "500"}, {"claim_id": "1348"}],
                      "gifts": {"gift_id": "5", "amount": "35"},
                      "invoice_numbers": [{"number": "302", "amount": "0.96"}]},
               total=995.96, status=0, user=596030180, payer=596676539, email="c@example.com",
               created="2023-08-30 11:07:50"),
    ]
    return records_df(spark, rows)
