"""Surrogate keys are dense, unique and independent of the input's partitioning."""

from __future__ import annotations

from tenderlake.operators.keys import number_rows


def test_dense_and_repeatable_across_partitionings(spark):
    data = [(i % 37, f"v{i % 11}") for i in range(500)]
    results = []
    for parts in (1, 7):
        df = spark.createDataFrame(data, "a int, b string").repartition(parts)
        numbered = number_rows(df, ["a", "b"], "k")
        rows = sorted((r.k, r.a, r.b) for r in numbered.collect())
        assert [r[0] for r in rows] == list(range(1, 501))
        results.append(rows)
    assert results[0] == results[1]
