"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tenderlake.llm.tables import Workspace


def _priority(vertex: str, turn: int) -> Column:
    return F.struct(F.xxhash64(vertex, F.lit(turn)), F.col(vertex))


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """Columns ``id`` and ``component`` (smallest id reachable) for every id in ``links``.

    ``links`` has two long columns, ``a`` and ``b``; direction, order and repeats don't matter.
    Each turn merges every vertex into the neighbour of least random priority, if that is less
    than its own, and keeps only the links between different merged vertices. Random priorities
    shrink chains as fast as stars, so the turns grow with the logarithm of the largest component.
    """
    edges = work.store(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    labels = None
    turn = 0
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        best = both.groupBy("a").agg(F.min(_priority("b", turn)).alias("best"))
        merged = F.when(F.col("best") < _priority("a", turn), F.col("best")["b"]).otherwise(F.col("a"))
        parents = work.store(best.select(F.col("a").alias("id"), merged.alias("component")), "parents")
        if labels is None:
            labels = parents
        else:
            above = parents.select(F.col("id").alias("component"), F.col("component").alias("above"))
            labels = labels.join(above, "component", "left").select("id", F.coalesce("above", "component").alias("component"))
        left = parents.toDF("a", "new_a")
        right = parents.toDF("b", "new_b")
        moved = edges.join(left, "a").join(right, "b").where("new_a <> new_b")
        edges = work.store(moved.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(), "links")
        turn += 1
    if labels is None:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    labels = work.store(labels, "labels")
    least = labels.groupBy("component").agg(F.min("id").alias("least"))
    return labels.join(least, "component").select("id", F.least("id", "least").alias("component"))
