import random
import statistics

from pyspark.sql import functions as F

from paystar.operators.graph import connected_components
from paystar.operators.stats import exact_group_median


def _union_find(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    comps = {}
    for v in vertices:
        comps.setdefault(find(v), []).append(v)
    return {v: min(members) for members in comps.values() for v in members}


def test_components_match_union_find(spark):
    rnd = random.Random(7)
    vertices = list(range(1, 300))
    # a hub joining many pairs, a long chain, and random pairs
    edges = [(1, v) for v in range(100, 140)] + [(i, i + 1) for i in range(200, 260)]
    edges += [(rnd.randint(1, 299), rnd.randint(1, 299)) for _ in range(60)] + [(5, 5)]
    want = _union_find(vertices, edges)
    vdf = spark.createDataFrame([(v,) for v in vertices], "vertex bigint")
    edf = spark.createDataFrame(edges, "u bigint, v bigint")
    got = {r.vertex: r.component_id for r in connected_components(vdf, edf).collect()}
    assert got == want


def test_exact_group_median(spark):
    rnd = random.Random(3)
    rows = [("hot", float(rnd.randint(0, 500))) for _ in range(4001)]
    rows += [("even", x) for x in (1.0, 2.0, 10.0, 20.0)] + [("one", 5.0)] + [("tied", 3.0)] * 6
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: r.median for r in exact_group_median(df, ["g"], "x").collect()}
    for g in ("hot", "even", "one", "tied"):
        assert got[g] == statistics.median([x for k, x in rows if k == g]), g
    assert df.where(F.col("g") == "hot").count() == 4001
