"""Texts with their middle moved, against the same rules applied to one text at a time."""

import hashlib
import random
import re

import pytest

from paystar.llm.fill_in_middle import fill_in_middle, restore

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(name, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if name is None else name}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_follow_the_rules_and_texts_come_back(spark):
    rng = random.Random(3)
    odd = [None, "", " ", "\t\n ", "word", " word", "word ", "<P>", "a <S> b", "< P > <", "<<>>M>", "é ü", "日本語 の　文", "\x1ca\x85b", "🙂" * 50, "x" * 3_000_000]
    texts = odd + ["".join(rng.choices(["a", "B", "ß", "<", ">", "P", "S", " ", "  ", "\n", "\r\n", "漢"], k=rng.randrange(60))) for _ in range(600)] + odd[:12]
    rows = [(None if i % 97 == 5 else i % 500, t, i, "x") for i, t in enumerate(texts)]  # ids repeat
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n bigint, output string")
    got = [tuple(r) for r in restore(fill_in_middle(docs)).collect()]
    want = [(r[0], *expected(r[0], r[1]), r[1] or "") for r in rows]
    key = lambda r: (r[0] is None, r[0] or 0, r[-1])
    assert sorted(got, key=key) == sorted(want, key=key)
    assert {r[2] for r in got} == {"plain", "spm", "psm"}


def test_no_rows_and_unclear_marks(spark):
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert restore(fill_in_middle(docs)).collect() == []
    for marks in (("<P>", "<P>x", "<M>"), ("<P<", "<S>", "<M>"), ("", "<S>", "<M>"), ("a", "a", "b")):
        with pytest.raises(ValueError):
            fill_in_middle(docs, marks=marks)
