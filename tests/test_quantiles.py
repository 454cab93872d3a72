"""Exact quantiles agree with a brute-force computation whatever the groups."""

from __future__ import annotations

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tenderlake.operators.quantiles import exact_quantiles

PROBS = [0.1, 0.25, 0.5, 0.75, 0.9]
NAMES = ["p10", "p25", "p50", "p75", "p90"]


def check(spark, rows):
    df = spark.createDataFrame(rows, "g string, v double").repartition(3)
    got = {r.g: [r[n] for n in NAMES] for r in exact_quantiles(df, ["g"], "v", PROBS, NAMES).collect()}
    groups = {g for g, v in rows if v is not None}
    assert set(got) == groups
    for g in groups:
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        assert np.allclose(got[g], np.quantile(vals, PROBS), rtol=1e-12, atol=1e-9), g


def test_interpolation_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    r = exact_quantiles(df, [], "v", [0.25, 0.5, 0.75], ["a", "b", "c"]).first()
    assert (r.a, r.b, r.c) == (1.75, 2.5, 4.75)


def test_infinities_are_ordinary_values(spark):
    inf = float("inf")
    df = spark.createDataFrame([(v,) for v in (inf, 1.0, inf, -inf, 2.0, inf)], "v double")
    assert list(exact_quantiles(df, [], "v", PROBS, NAMES).first()) == [-inf, 1.25, inf, inf, inf]


def test_many_groups_and_one_value_on_a_third_of_the_rows(spark):
    rng = np.random.default_rng(3)
    rows = [(f"g{i % 200}", 0.0 if i % 3 == 0 else float(rng.lognormal(9, 4)) * (-1) ** i) for i in range(6000)]
    check(spark, rows)


def test_hot_group_and_null_group(spark):
    rng = np.random.default_rng(7)
    rows = [("hot", float(x)) for x in rng.integers(0, 1000, 3000)]
    rows += [(None, float(x)) for x in rng.normal(size=20)] + [("one", 5.0), ("empty", None)]
    check(spark, rows)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-50, 50).map(float))),
        min_size=1,
        max_size=60,
    )
)
def test_matches_numpy(spark, rows):
    check(spark, rows)


def test_no_values_gives_no_rows(spark):
    df = spark.createDataFrame([("a", None)], "g string, v double")
    assert exact_quantiles(df, ["g"], "v", [0.5], ["m"]).count() == 0
