"""Near-duplicate vectors against all pairs."""

import numpy as np
import pytest

from paystar.llm.vector_duplicates import learn_codes, near_vectors

SCHEMA = "vec_id bigint, embedding array<double>, copies int"


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(400, 32))
    near = base[:60] + rng.normal(size=(60, 32)) * 0.12
    hot = base[0] + rng.normal(size=(150, 32)) * 0.05
    vectors = np.vstack([base, near, hot, base[:20], base[:5] * 3])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    n = len(rows)
    odd = [None, [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0], []]
    rows += [(n + i, v, 1) for i, v in enumerate(odd)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    root = np.arange(n)
    for _ in range(20):
        root = np.minimum(root, np.where(linked, root[None, :], n).min(1))
    for block in (2000, 40):  # with small blocks, the hot bucket is compared block by block
        got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, SCHEMA), block_size=block).collect()}
        assert len(got) == n + len(odd)
        found = np.array([got[i].n_links for i in range(n)])
        assert (found <= linked.sum(1)).all() and found.sum() >= 0.98 * linked.sum()
        assert np.mean([got[i].component_id == root[i] for i in range(n)]) > 0.98
        assert all((got[n + i].n_links, got[n + i].component_id, got[n + i].kept) == (0, n + i, True) for i in range(len(odd)))


def test_vectors_of_every_length_are_linked(spark):
    rng = np.random.default_rng(5)
    vectors = []
    for n, size in ((150, 32), (60, 16), (1, 8)):
        base = rng.normal(size=(n, size))
        vectors += [*base, *(base[:20] + rng.normal(size=base[:20].shape) * 0.05), *base[:10]]
    unit = [v / np.linalg.norm(v) for v in vectors]
    links = [sum(len(u) == len(v) and u @ v >= 0.95 for v in unit) - 1 for u in unit]
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], SCHEMA)
    assert [r.n_links for r in near_vectors(rows).orderBy("vec_id").collect()] == links
    found = [r.n_links for r in near_vectors(rows, block_size=50).orderBy("vec_id").collect()]  # more than are compared at once
    assert all(a <= b for a, b in zip(found, links)) and sum(found) >= 0.98 * sum(links)


def test_codes_for_many_vectors_with_a_common_direction_find_near_pairs():
    rng = np.random.default_rng(3)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    vectors = unit(rng.normal(size=(3000, 64)) + 1.49)  # a mean cosine of 0.69
    codes = learn_codes(vectors[:1500], 10**8, 0.95)
    one = vectors[1500:]
    aside = rng.normal(size=one.shape)
    aside = unit(aside - (aside * one).sum(1, keepdims=True) * one)
    other = 0.95 * one + np.sqrt(1 - 0.95**2) * aside
    assert (codes.keys(one) == codes.keys(other)).any(1).mean() > 0.985


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(None, [1.0, 0.0], 1), (None, [1.0, 0.0], 1), (3, [1.0, 0.0], 1)]])
def test_few_rows(spark, rows):
    got = near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows) and all(r.kept for r in got if r.vec_id is not None)
