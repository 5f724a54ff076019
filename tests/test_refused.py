"""Refused log records keep their text exactly. The log bodies are made up for the tests."""

import json
from collections import Counter

from pyspark.sql import functions as F

from paystar.plans import jobs
from paystar.sources.refused import element_texts, refused_log_records

BAD = [
    '{"id" : "x",  "note":"a, ]} \\" \\\\", "total_amount":1e2}',
    '{"total_amount": "5", "id": 3000000000,\n "extra": [1, {"a": [2, 3]}]}',
    "[1, [2]]",
    '"te,xt"',
    "null",
    "-0.50",
]


def test_elements_keep_their_spelling(spark):
    good = '{"id": 1, "extra": {"x": [",", "]"]}}'
    body = "﻿\n[ " + " ,\n".join([good, *BAD, good]) + "\t]\n"
    rows = [("a", body), ("b", '﻿ [{"id": "1"}'), ("c", "[]"), ("d", "{}"), ("e", f"[{good}]"), ("f", ""), ("g", "[3]")]
    files = spark.createDataFrame(rows, "log_file string, body string").withColumn("received_at", F.lit("2024-01-01").cast("timestamp_ntz"))
    got = {(r.log_file, r.position): (r.reason, r.bad_fields, r.text) for r in refused_log_records(files).collect()}
    reasons = [("type_mismatch", "id"), ("type_mismatch", "id,total_amount")] + [("not_object", None)] * 4
    expected = {("a", i + 2): (*reason, text) for i, (reason, text) in enumerate(zip(reasons, BAD))}
    expected |= {(f, None): ("malformed", None, dict(rows)[f]) for f in "bdf"} | {("g", 1): ("not_object", None, "3")}
    assert got == expected


def test_elements_are_found_in_any_well_formed_array():
    values = ["[", {"a]": ["\\", '"', {}]}, [], [[]], 0, True, " é\\u"]
    for indent in (None, 3):
        texts = element_texts(json.dumps(values, indent=indent), list(range(1, len(values) + 1)))
        assert [json.loads(t) for t in texts] == values


def test_refused_and_accepted_elements_add_up(spark, small_dir):
    refused = jobs.refused_log_records(spark, small_dir).collect()
    by_file = Counter(r.log_file for r in refused if r.position)
    files = {r.log_file: r for r in jobs.log_document_inventory(spark, small_dir).collect()}
    assert {f: r.n_rejected for f, r in files.items() if r.n_rejected} == by_file
    assert {r.log_file for r in refused if r.position is None} == {f for f, r in files.items() if not r.readable}
