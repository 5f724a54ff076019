"""Ranked documents against the score of every document, computed one by one."""

import math
import random
import re
from collections import Counter

from paystar.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def all_scores(docs, queries, k):
    counts = [(name, Counter(terms(text))) for name, text in docs if name is not None and terms(text)]
    total = sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in queries:
        scores = []
        for name, c in counts:
            m = 25 + 75 * sum(c.values()) * len(counts) // total
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            scores += [(-score, name)] * (score > 0)
        out += [(item, rank, name, -score) for rank, (score, name) in enumerate(sorted(scores)[:k], 1)]
    return out


def found_by(spark, docs, queries, **options):
    index = ranked_search.build_index(spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 as terms", "2 as id").repartition(3))
    got = ranked_search.search(index, spark.createDataFrame(queries, "item_id bigint, text string").selectExpr("*", "1 as query"), **options).collect()
    return sorted((tuple(r) for r in got), key=str)


def test_ranking_equals_scoring_every_document(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(400)] + ["Straße", "日本語", "x1"]
    weights = [1 / (i + 1) for i in range(len(words))]  # some words are in most documents
    text = lambda n: rng.choice([" ", ", ", "-"]).join(rng.choices(words, weights, k=n))
    docs = [(i, text(rng.randrange(1, 80))) for i in range(4000)]
    docs += [(10_000 + i, docs[0][1].upper()) for i in range(700)] + [(20_000, None), (20_001, ""), (20_002, " ?!"), (None, text(5)), (5, docs[5][1]), (20_003, text(200_000))]
    queries = [(i, text(rng.randrange(1, 30))) for i in range(40)] + [(100, docs[0][1]), (100, text(5)), (None, text(5)), (101, None), (102, "unknownword"), (103, "¡ ! ?")]
    want = sorted(all_scores(docs, queries, 10), key=str)
    assert found_by(spark, docs, queries) == want
    assert found_by(spark, docs, queries, queries_at_once=9) == want


def test_skipping_loses_nothing(spark):
    import numpy as np

    rng = np.random.default_rng(5)
    ids = rng.permutation(3000)
    for short in (0, 100, 5000):
        lists = []
        for size in (3, 40, 400, 1500, 3000):
            docs = np.sort(rng.choice(3000, size, replace=False))
            lists.append((docs, rng.integers(1, 20_000 // size + 2, size)))
        scores = np.zeros(3000, np.int64)
        for docs, values in lists:
            scores[docs] += values
        best = ranked_search.Best(10)
        ranked_search.rank_block(lists, ids, best, short=short, at_once=64)
        order = np.lexsort((ids, -scores))[:10]
        assert (best.ids == ids[order]).all() and (best.scores == scores[order]).all()


def test_no_documents_or_queries(spark):
    assert found_by(spark, [], [(1, "a")]) == [] and found_by(spark, [(1, "a b"), (2, None)], []) == []
