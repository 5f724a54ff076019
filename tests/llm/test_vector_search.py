"""Nearest vectors against a comparison with all vectors."""

import numpy as np

from paystar.llm.vector_search import nearest

SCHEMA = "vec_id bigint, embedding array<double>, rank int"


def all_pairs(ids, vectors, k):
    """{query id: [(id, score)]} for queries with an id divisible by 5."""
    out = {}
    for i in np.flatnonzero(ids % 5 == 0):
        scores = (vectors * vectors[i]).sum(1)
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != ids[i]][:k]
        out[int(ids[i])] = [(int(ids[j]), scores[j]) for j in order]
    return out


def found_by(spark, rows, **options):
    df = spark.createDataFrame(rows, SCHEMA)
    got = {}
    for r in sorted(nearest(df, df.where("vec_id % 5 = 0"), **options).collect()):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(got[r.query_id])
    return got


def test_most_true_neighbours_are_found_in_several_shards(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 32)) * rng.lognormal(size=(3000, 1))  # lengths differ widely
    vectors[1000:1900] = vectors[7]  # a vector with many copies
    ids = rng.permutation(len(vectors))
    want = all_pairs(ids, vectors, 10)
    got = found_by(spark, [(int(i), v.tolist(), 1) for i, v in zip(ids, vectors)], k=10, shard_size=600, width=60, queries_at_once=150)
    assert got.keys() == want.keys() and all(len(g) == 10 for g in got.values())
    assert np.mean([w in g for q in want for w, g in ((n, dict(got[q])) for n, _ in want[q])]) >= 0.9
    for q, rows in got.items():
        assert all(abs(score - vectors[ids == q][0] @ vectors[ids == n][0]) < 1e-9 for n, score in rows)


def test_unusable_few_and_repeated_rows(spark):
    assert found_by(spark, []) == {}
    odd = [None, [], [0.0, 0.0], [float("nan"), 1.0], [float("inf"), 1.0], [None, 1.0]]
    rows = [(5 * i, v, 1) for i, v in enumerate(odd)] + [(None, [1.0, 2.0], 1)]
    assert found_by(spark, rows) == {}
    # equal scores go by id, vectors of other lengths don't meet, a repeated row counts as often as it occurs
    more = [(100, [1.0, 0.0], 1), (103, [2.0, 1.0], 1), (102, [2.0, 5.0], 1), (101, [3.0, 0.0], 1), (101, [3.0, 0.0], 1), (104, [1.0, 1.0, 1.0], 1)]
    assert found_by(spark, rows + more) == {100: [(101, 3.0), (101, 3.0), (102, 2.0), (103, 2.0)]}
