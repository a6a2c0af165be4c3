"""Vector operators against brute force, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from tripmart.llm import nearest, vector_dedup


@pytest.fixture(scope="module")
def table(spark):
    random = np.random.default_rng(2)
    x = random.standard_normal((600, 16))
    x[300:330] = x[0] + 0.1 * random.standard_normal((30, 16))
    x[400:405] = x[1]
    odd = [(9000, None), (9001, []), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16)]
    return x, spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")


def test_nearest_reaches_its_recall(table):
    x, vectors = table
    got = nearest.nearest(vectors, every=20, k=10).collect()
    scores = x[::20] @ x.T
    scores[np.arange(30), np.arange(0, 600, 20)] = -np.inf
    true = {(i * 20, int(j)) for i, row in enumerate(scores) for j in np.argsort(-row, kind="stable")[:10]}
    assert len(got) == 300
    assert len(true & {(r.query_id, r.vec_id) for r in got}) >= 0.9 * len(true)
    assert all(r.score == pytest.approx(x[r.query_id] @ x[r.vec_id]) for r in got)


def test_duplicate_groups_match_all_pairs(table):
    x, vectors = table
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.95
    root = np.arange(600)
    for _ in range(20):
        root = np.where(links, root[None, :], 600).min(axis=1)
    got = {r.vec_id: r for r in vector_dedup.duplicate_groups(vectors, 0.95).collect()}
    assert len(got) == 605 and got[9003].kept and got[9000].n_links == 0
    assert [got[i].n_links for i in range(600)] == (links.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(600)] == root.tolist()


def test_a_large_group_of_near_copies_keeps_all_its_links(spark):
    random = np.random.default_rng(5)
    x = random.standard_normal((6000, 16))
    x[1000:] = x[0] + 0.2 * random.standard_normal((5000, 16))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in vector_dedup.duplicate_groups(vectors, 0.95).collect()}
    assert [got[i] for i in range(6000)] == links.tolist()
