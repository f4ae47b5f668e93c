"""Top-k search against all inner products."""

from __future__ import annotations

import numpy as np
import pytest

from coverwise.llm.topk import best_of_shard, most_similar


def expected(rows: list[tuple], every: int, k: int) -> list[tuple]:
    sound = [(i, np.floor(np.array(v, float) * 64).astype(int)) for i, v, *_ in rows
             if i is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for a, (query, q) in enumerate(sound):
        if query % every == 0:
            others = sorted((-int(q @ v), i) for b, (i, v) in enumerate(sound) if b != a and len(v) == len(q))
            found += [(query, rank, i, -score) for rank, (score, i) in enumerate(others[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("shard,block", [(8192, 1024), (150, 7)])
def test_best_equal_all_inner_products(spark, shard, block):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((900, 16)) / 4
    vectors[300:340] = vectors[:40] + 0.01 * rng.standard_normal((40, 16))
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[20].tolist(), 0) for i in range(30)]  # many ties
    rows += [rows[20], rows[21], (2000, None, 0), (2020, [], 0), (2040, [None] * 16, 0), (2060, [float("nan")] * 16, 0), (2080, [float("inf")] * 16, 0),
             (2100, [0.0] * 16, 0), (2120, [1.0, 2.0], 0), (2121, [-1.0, 0.5], 0), (2140, [1.0], 0), (None, vectors[0].tolist(), 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int").repartition(3)
    assert sorted(tuple(r) for r in most_similar(table, shard=shard, block=block).collect()) == expected(rows, 20, 20)
    assert most_similar(table.limit(0)).count() == 0


def test_proof_ends_the_search_early_without_losing_anyone():
    rng = np.random.default_rng(3)
    vectors = np.floor(64 * rng.standard_normal((4000, 64)) / 8).astype(int)
    size = np.frexp(np.abs(vectors.T).astype(float))[1] - 1
    squares = vectors.T.astype(float) ** 2
    segments = [(np.flatnonzero(size == n), vectors.T.ravel()[np.flatnonzero(size == n)], np.sqrt(np.where(size < n, squares, 0).sum(axis=0)))
                for n in range(size.max(), -1, -1)]
    queries = vectors[:50]
    query, vector, score = best_of_shard(queries, np.arange(50), segments, 20)
    products = queries @ vectors.T
    assert (products[query, vector] == score).all()
    for q in range(50):
        order = np.argsort(-np.where(np.arange(4000) == q, -10**9, products[q]), kind="stable")[:20]
        assert set(order) <= set(vector[query == q])
    assert len(query) > 50 * 20  # possible members that had to be scored
