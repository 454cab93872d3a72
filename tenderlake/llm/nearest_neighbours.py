"""Nearest neighbours through cross-polytope hashing.

In each of several tables, a fast pseudo-random rotation (signs and Hadamard transforms) turns the
vectors, and each falls into the cell of the signed axis nearest to it. A query looks into the cells
of its nearest axes, until they hold enough vectors, and ranks what it finds by exact distance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from tenderlake.llm.tables import stored
from tenderlake.llm.vectors import matrix, unit, usable

#: Cells are searched in parts of about this many vectors.
PART = 4_000
ROTATIONS = 3
KEY = ["width", "table", "cell", "part"]


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row, whose length is a power of two."""
    n, width = rows.shape
    step = 1
    while step < width:
        pairs = rows.reshape(n, width // (2 * step), 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        step *= 2
    return rows / np.sqrt(width)


def axis_scores(vectors: np.ndarray, table: int) -> np.ndarray:
    """How near each vector is to every signed axis: the positive ones, then the negative ones."""
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    turned = np.pad(unit(vectors), ((0, 0), (0, width - vectors.shape[1])))
    signs = np.random.default_rng([table, width]).choice([-1.0, 1.0], (ROTATIONS, width))
    for flip in signs:
        turned = hadamard(turned * flip)
    return np.concatenate([turned, -turned], axis=1)


def _cells(tables: int) -> Callable:
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, rows in batch.groupby(batch["embedding"].map(len)):
                vectors = matrix(rows["embedding"])
                cells = np.stack([axis_scores(vectors, t).argmax(axis=1) for t in range(tables)], axis=1)
                yield rows.assign(width=width, cells=list(cells.astype(np.int32)))

    return place


def _probes(sizes: dict[tuple[int, int, int], int], tables: int, probes: int, enough: int) -> Callable:
    """Where each query looks: its ``probes`` nearest cells, and more until they hold ``enough``."""

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, rows in batch.groupby(batch["embedding"].map(len)):
                vectors = matrix(rows["embedding"])
                for table in range(tables):
                    order = np.argsort(-axis_scores(vectors, table), axis=1, kind="stable")
                    held = np.array([sizes.get((width, table, c), 0) for c in range(order.shape[1])])
                    before = np.cumsum(held[order], axis=1) - held[order]
                    looked = (before < enough) | (np.arange(order.shape[1]) < probes)
                    yield rows.assign(width=width, table=table, cells=[o[seen & (held[o] > 0)].astype(np.int32) for o, seen in zip(order, looked, strict=True)])

    return probe


def _search(k: int) -> Callable:
    columns = ["query_id", "vec_id", "score"]

    def search(key: tuple, queries: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(members):
            return pd.DataFrame({c: [] for c in columns})
        q, m, ids = matrix(queries["embedding"]), matrix(members["embedding"]), members["vec_id"].to_numpy()
        squares = (m * m).sum(axis=1)
        out = []
        for query, vector in zip(queries["vec_id"], q, strict=True):
            rough = squares - 2 * (m @ vector)  # ranks as the distance does, up to rounding
            other = np.flatnonzero(ids != query)
            if len(other) > k:
                bar = np.partition(rough[other], k - 1)[k - 1]
                other = other[rough[other] <= bar + 1e-9 * (abs(bar) + squares.max() + vector @ vector)]
            exact = np.sqrt(((m[other] - vector) ** 2).sum(axis=1))
            best = np.lexsort((ids[other], exact))[:k]
            out.append(pd.DataFrame({"query_id": query, "vec_id": ids[other[best]], "score": exact[best]}))
        return pd.concat(out)

    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, tables: int = 10, probes: int = 10, enough: int = 1_000) -> DataFrame:
    """The ``k`` nearest ``vectors`` found for each query, by Euclidean distance.

    Both tables need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, the exact distance in double precision; ties go to the
    smaller vec_id. A query isn't its own neighbour. Vectors that are null or zero, or hold null or
    non-finite components, take no part, and vectors of different lengths don't meet. Of rows that
    repeat a vec_id, the least vector counts. With no more than ``enough`` vectors the search is
    exact; beyond, ``tables`` and ``probes`` trade work for recall.

    Of equal vectors only the ``k + 1`` smallest ids can be among the nearest, so only those are
    indexed. Full cells are searched part by part.
    """
    same = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    members = usable(vectors).withColumn("same", same).where(F.col("same") <= k + 1).drop("same")
    members = stored(members.mapInPandas(_cells(tables), "vec_id long, embedding array<double>, width int, cells array<int>"), "cells")
    placed = members.select("vec_id", "embedding", "width", F.posexplode("cells").alias("table", "cell"))
    counted = placed.groupBy("width", "table", "cell").count()
    sizes = {(r[0], r[1], r[2]): r[3] for r in counted.collect()}  # at most two cells a dimension in each table

    asked = usable(queries).mapInPandas(_probes(sizes, tables, probes, enough), "vec_id long, embedding array<double>, width int, table int, cells array<int>")
    asked = asked.withColumn("cell", F.explode("cells")).drop("cells")
    parts = counted.select("width", "table", "cell", F.ceil(F.col("count") / PART).cast("int").alias("parts"))
    asked = asked.join(parts, ["width", "table", "cell"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    placed = placed.join(parts, ["width", "table", "cell"]).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")).drop("parts")
    found = asked.groupBy(*KEY).cogroup(placed.groupBy(*KEY)).applyInPandas(_search(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
