"""Near-duplicate embeddings through a pivot-permutation index.

Each vector is described by the reference points (pivots) nearest to it. Similar vectors have much
the same nearest pivots. An inverted list for every two pivots holds the vectors that have both
among their nearest, so vectors that meet share at least two; their cosine then decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations
from math import sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tenderlake.llm.components import connected_components
from tenderlake.llm.tables import Workspace
from tenderlake.llm.vectors import matrix, unit, usable

#: Pivots are chosen from so many vectors, picked by hash; none is closer to another than APART.
SAMPLE, APART = 2_000, 0.7
#: Lists are compared in blocks of at most so many vectors.
BLOCK = 1_500


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    chosen: list[np.ndarray] = []
    for row in sample:
        if len(chosen) < count and all(row @ other < APART for other in chosen):
            chosen.append(row)
    return np.array(chosen)


def _describe(pivots: dict[int, np.ndarray], nearest: int) -> Callable:
    """The ``nearest`` pivots of each vector, by number."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, rows in batch.groupby(batch["embedding"].map(len)):
                points = pivots.get(width)
                if points is not None:
                    close = np.argsort(-unit(matrix(rows["embedding"])) @ points.T, axis=1, kind="stable")[:, :nearest]
                    yield rows.assign(width=width, nearest=list(np.sort(close, axis=1).astype(np.int32)))

    return describe


def _compare(similarity: float) -> Callable:
    """Links inside one block of a list, or between two blocks.

    A pair is counted only in the first list that holds both. Per vector: the vectors linked with
    it, copies included, and the least id that it reaches inside the block.
    """

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, low, high, first, second = key
        vectors, ids = unit(matrix(rows["embedding"])), rows["vec_id"].to_numpy()
        linked = vectors @ vectors.T >= similarity
        if first != second:
            part = rows["part"].to_numpy()
            linked &= part[:, None] != part[None, :]
        np.fill_diagonal(linked, False)
        if not linked.any():
            return pd.DataFrame({"vec_id": [], "links": [], "least": []}).astype("int64")
        near = np.stack(rows["nearest"].to_list())
        before = np.zeros((len(rows), high), np.float32)
        at, which = np.nonzero((near < high) & (near != low))
        before[at, near[at, which]] = 1
        links = (linked & (before @ before.T == 0)) @ rows["copies"].to_numpy()
        least = ids.copy()
        while True:
            reached = np.minimum(least, np.where(linked, least[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (reached == least).all():
                break
            least = reached
        some = linked.any(axis=1)
        return pd.DataFrame({"vec_id": ids[some], "links": links[some], "least": least[some]})

    return compare


def link_embeddings(vectors: DataFrame, similarity: float = 0.9, nearest: int = 5, per_list: int = 150) -> DataFrame:
    """Link vectors whose cosine, in double precision, is at least ``similarity``.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored. Returns a row per
    vec_id: ``n_links`` (other vectors linked with it), ``component_id`` (smallest vec_id reachable,
    itself included) and ``kept`` (true for that smallest one). Vectors that are null or zero, or
    hold null or non-finite components, link with nothing, as do vectors of different lengths. Of
    rows that repeat a vec_id, the least vector counts. The index can miss a link between vectors
    that share fewer than two of their nearest pivots; every link it returns is exact.

    There are so many pivots that a list holds about ``per_list`` vectors, were they spread evenly.
    Equal vectors are indexed once, with their number. Long lists are compared block by block, so
    no task holds a whole one.
    """
    work = Workspace(vectors.sparkSession, "linked-vectors")
    good = work.store(usable(vectors), "vectors")
    distinct = work.store(good.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct")
    pivots = max(nearest, round(sqrt(distinct.count() * nearest * (nearest - 1) / per_list)))
    sample = distinct.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    points = {width: choose_pivots(unit(matrix(rows["embedding"])), pivots) for width, rows in sample.groupby(sample["embedding"].map(len))}
    for width in [r[0] for r in distinct.select(F.size("embedding")).distinct().collect() if r[0] not in points]:
        rest = distinct.where(F.size("embedding") == width).orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
        points[width] = choose_pivots(unit(matrix(rest["embedding"])), pivots)

    described = distinct.mapInPandas(_describe(points, nearest), "embedding array<double>, vec_id long, copies long, width int, nearest array<int>")
    # with a single pivot there is no second one to share, so all vectors meet in one list
    described = work.store(described.withColumn("nearest", F.when(F.size("nearest") > 1, F.col("nearest")).otherwise(F.array(F.lit(0), F.lit(1)))), "described")
    pairs = F.array(*[F.when(F.size("nearest") > j, F.struct(F.get("nearest", F.lit(i)).alias("low"), F.get("nearest", F.lit(j)).alias("high"))) for i, j in combinations(range(nearest), 2)])
    listed = described.select("vec_id", "width", F.explode(F.filter(pairs, lambda p: p.isNotNull())).alias("p")).select("vec_id", "width", "p.*")
    sizes = listed.groupBy("width", "low", "high").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"), F.count("*").alias("n")).where("n > 1").drop("n")
    held = listed.join(sizes, ["width", "low", "high"]).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
    held = held.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn("first", F.least("part", "other")).withColumn("second", F.greatest("part", "other"))
    met = held.drop("parts", "other").join(described.drop("width"), "vec_id")
    found = work.store(met.groupBy("width", "low", "high", "first", "second").applyInPandas(_compare(similarity), "vec_id long, links long, least long"), "found")

    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("least").alias("b")), work).toDF("vec_id", "group")
    settled = distinct.join(links, "vec_id", "left").join(groups, "vec_id", "left")
    settled = settled.select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("group", "vec_id").alias("group"))
    linked = good.join(settled, "embedding").select("vec_id", "links", "group")
    everything = vectors.select("vec_id").distinct().join(linked, "vec_id", "left")
    result = everything.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("group", "vec_id").alias("component_id"))
    return work.finish(result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
