"""Embedding operators against brute force on made-up vectors, odd ones included."""

from __future__ import annotations

import numpy as np
import pytest

from tenderlake.llm.embedding_dedup import link_embeddings
from tenderlake.llm.nearest_neighbours import nearest_neighbours


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    good = [v for centre in rng.normal(size=(40, 16)) for v in centre + rng.normal(size=(6, 16)) * 0.1]
    good += [good[0]] * 5
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15], [float("inf"), *[1.0] * 15], [1.0, 2.0]]
    rows = [(i, [float(np.float32(x)) for x in v], i) for i, v in enumerate(good)] + [(1000 + i, v, i) for i, v in enumerate(odd)]
    return len(good), spark.createDataFrame(rows, "vec_id long, embedding array<float>, cell int")


def _matrix(count, table):
    return np.array([r.embedding for r in sorted(table.where(f"vec_id < {count}").collect())], float)


def test_links_match_brute_force(vectors, spark):
    count, table = vectors
    m = _matrix(count, table)
    unit = m / np.linalg.norm(m, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    rows = {r.vec_id: r for r in link_embeddings(table).collect()}
    found, true = sum(rows[i].n_links for i in range(count)), linked.sum() - count
    assert 0.9 * true <= found <= true
    assert all(linked[i, rows[i].component_id] for i in range(count))
    assert [(rows[i].n_links, rows[i].component_id, rows[i].kept) for i in range(1000, 1006)] == [(0, i, True) for i in range(1000, 1006)]
    assert link_embeddings(spark.createDataFrame([], table.schema)).count() == 0


def test_neighbours_match_brute_force(vectors):
    count, table = vectors
    m = _matrix(count, table)
    rows = nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=7).collect()
    for query in range(0, count, 20):
        distance = np.sqrt(((m - m[query]) ** 2).sum(axis=1))
        best = [int(i) for i in np.lexsort((np.arange(count), distance)) if i != query][:7]
        found = sorted((r["rank"], r.vec_id, r.score) for r in rows if r.query_id == query)
        assert [f[1] for f in found] == best and np.allclose([f[2] for f in found], distance[best], rtol=0, atol=1e-12)
    assert {r.query_id for r in rows} <= set(range(count))
