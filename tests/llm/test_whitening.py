"""Whitening against covariances from exact fractions, on small made-up vectors."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from tenderlake.llm.whitening import whiten

KIND = "vec_id long, embedding array<double>, n string, component int"


def _grid(vector):
    return [math.floor(64 * c) + 1_000_000 for c in vector]


@pytest.mark.parametrize(("far", "components"), [(1.0, 2), (1e9, 1)])
def test_whitened_vectors_match_exact_covariances(spark, far, components):
    rng = random.Random(5)
    good = [[rng.gauss(0, s) for s in (3, 1, 2)] for _ in range(60)]
    good[7][1] = far  # a distant entry, beyond what squares of 64-bit numbers hold
    odd = [None, [], [1.0, None, 2.0], [1.0, float("nan"), 2.0], [float("inf"), 0.0, 0.0], [1.0, 2.0]]
    rows = [(i, v, "x", 9) for i, v in enumerate(good + odd)] + [(3, good[3], "x", 9), (None, good[4], None, None)]
    used = [(i, _grid(v)) for i, v, *_ in rows if v and len(v) == 3 and all(c is not None and math.isfinite(c) for c in v)]

    n, d = len(used), 3
    sums = [sum(x[k] for _, x in used) for k in range(d)]
    centred = [[Fraction(n * x[k] - sums[k], n) for k in range(d)] for _, x in used]
    covariance = np.array([[float(sum(r[i] * r[j] for r in centred) / n) for j in range(d)] for i in range(d)])
    values, vectors = np.linalg.eigh(covariance)

    found = whiten(spark.createDataFrame(rows, KIND).repartition(5), components=components).collect()
    assert len(found) == components * n
    assert {r.n for r in found} == {n}
    deviation = {i: sum((n * x[k] - sums[k]) ** 2 for k in range(d)) for i, x in used}
    assert all(r.deviation == (deviation[r.vec_id] if deviation[r.vec_id] < 2**63 else None) for r in found)
    for component in range(1, components + 1):
        e, v = values[d - component], vectors[:, d - component]
        mine = {r.vec_id: r for r in found if r.component == component}
        want = {i: float(np.array(c, float) @ v) / math.sqrt(e) for (i, _), c in zip(used, centred, strict=True)}
        sign = 1 if mine[7].whitened * want[7] > 0 else -1
        assert all(math.isclose(mine[i].whitened, sign * want[i], abs_tol=1e-6) for i in want)
        assert math.isclose(mine[7].explained, e / np.trace(covariance), rel_tol=1e-6)
    assert max(r.identity_error for r in found) < 1e-6


def test_tables_in_which_nothing_varies_have_no_components(spark):
    for rows in ([], [(1, None, "", 0)], [(1, [1.0, 2.0], "", 0)], [(i, [1.0, 2.0], "", 0) for i in range(3)]):
        found = whiten(spark.createDataFrame(rows, KIND))
        assert found.columns[:3] == ["vec_id", "component", "n"]
        assert found.count() == 0
