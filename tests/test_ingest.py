from pyspark.sql import functions as F

from paystar.sources import json_lines

# made-up log lines for the tests
GOOD = '{"id": 1, "total_amount": 10, "status": 1, "created": "2023-01-01 00:00:00", "channel": "web"}'
LINES = [
    ("a.json", 1, GOOD),
    ("a.json", 2, "   \r"),
    ("a.json", 3, '{"id": 2, "total_amount": "5.0"}'),
    ("a.json", 4, '{"id": 3000000000}'),
    ("a.json", 5, '{"id": 4, "created": 20230101}'),
    ("a.json", 6, '{"id": 5, "total_amount": 1.5'),
    ("a.json", 7, '  {"id": 6, "total_amount": 995.96, "payment_email": "\\u00e9@x.org"}\r'),
    ("a.json", 8, "[1, 2]"),
    ("a.json", 9, '{"id": "7"}'),
]


def test_lines_classified(spark, scratch):
    df = spark.createDataFrame(LINES, "log_file string, line_no bigint, line string")
    json_lines.ingest_lines(df, scratch)
    acc = {r.line_no: r for r in json_lines.accepted_records(spark, scratch).collect()}
    rej = {r.line_no: r.reason for r in json_lines.quarantined_lines(spark, scratch).collect()}
    assert set(acc) == {1, 7}
    assert acc[1].total_amount == 10.0 and acc[1].id == 1
    assert abs(acc[7].total_amount - 995.96) < 1e-4 and acc[7].payment_email == "é@x.org"
    assert rej == {3: "type_mismatch", 4: "type_mismatch", 5: "type_mismatch", 6: "malformed",
                   8: "malformed", 9: "type_mismatch"}
    inv = json_lines.log_file_inventory(df.withColumn("received_at", F.current_timestamp())).first()
    assert (inv.n_lines, inv.n_blank, inv.n_accepted, inv.n_rejected) == (9, 1, 2, 6)
