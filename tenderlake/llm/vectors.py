"""Checks shared by the operators on embedding vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F


def usable(vectors: DataFrame) -> DataFrame:
    """One row per ``vec_id`` whose vector isn't null or zero and has only finite components.

    Of rows that repeat a vec_id, the one with the least vector stands for all.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    good = good.where("vec_id is not null and embedding is not null").where(finite & F.exists("embedding", lambda x: x != 0))
    return good.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_list()).astype(np.float64) if len(column) else np.zeros((0, 0))


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, first by their largest component, so that nothing overflows."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
