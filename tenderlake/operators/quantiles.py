"""Exact interpolated quantiles per group, by one method whatever the size.

Rows are counted per (group, value) first, so a common value collapses to one row in every task.
The counts then fall into ranges of values about one percent wide. A running total over a group's
ranges, of which there are a few thousand, tells which ranges hold the ranks asked for, and only
their values are put in order. A group with nearly all rows is thus spread over many tasks.

The result uses linear interpolation between order statistics: for probability q over n values the
position is q * (n - 1), counted from 0. Infinities are ordinary values, and NaN is the greatest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranges of values per doubling.
STEPS = 64
# Above minus the binary logarithm of the least positive double.
LOWEST = 1100


def _range_of(v: Column) -> Column:
    """A number for the value's range that never falls when the value rises."""
    size = F.least(F.log2(F.abs(v)), F.lit(2000.0))
    step = F.floor((size + LOWEST) * STEPS)
    return F.when(v == 0, 0).when(v < 0, -step).otherwise(step).cast("long")


def _interpolate(lo: Column, hi: Column, frac: Column) -> Column:
    return F.when((frac == 0) | (lo == hi), lo).otherwise((1 - frac) * lo + frac * hi)


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """One row per group that has a non-null value: the group columns and one column per
    probability (named by ``names``), each the exact interpolated quantile as a double.

    Groups with no non-null value do not appear; callers left-join onto their groups.
    """
    groups = [F.col(c).alias(f"_g{i}") for i, c in enumerate(by)] or [F.lit(0).alias("_g0")]
    keys = [f"_g{i}" for i in range(len(groups))]
    counts = (
        df.select(*groups, F.col(value).cast("double").alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy(*keys, "_v")
        .agg(F.count(F.lit(1)).alias("_count"))
        .withColumn("_range", _range_of(F.col("_v")))
    )
    group = Window.partitionBy(*keys)
    upto = F.sum("_in_range").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0))
    ranges = counts.groupBy(*keys, "_range").agg(F.sum("_count").alias("_in_range"))
    ranges = ranges.withColumn("_n", F.sum("_in_range").over(group)).withColumn("_before", upto - F.col("_in_range"))

    positions = [F.lit(float(q)) * (F.col("_n") - 1) for q in probs]
    ranks = [rank for p in positions for rank in (F.floor(p), F.ceil(p))]

    def holds(rank: Column, before: str, rows: str) -> Column:
        return (rank >= F.col(before)) & (rank < F.col(before) + F.col(rows))

    wanted = ranges.where(F.exists(F.array(*ranks), lambda r: holds(r, "_before", "_in_range")))
    wanted = wanted.select(*[F.col(k).alias(f"_w{k}") for k in keys], F.col("_range").alias("_w"), "_n", "_before")
    same = F.col("_range") == F.col("_w")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_w{k}"))
    inside = Window.partitionBy(*keys, "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    placed = counts.join(wanted, same).withColumn("_at", F.col("_before") + F.sum("_count").over(inside) - F.col("_count"))

    found = [F.max(F.when(holds(rank, "_at", "_count"), F.col("_v"))).alias(f"_r{i}") for i, rank in enumerate(ranks)]
    picked = placed.groupBy(*keys).agg(F.max("_n").alias("_n"), *found)
    results = [_interpolate(F.col(f"_r{2 * i}"), F.col(f"_r{2 * i + 1}"), p - F.floor(p)).alias(n) for i, (p, n) in enumerate(zip(positions, names, strict=True))]
    return picked.select(*[F.col(k).alias(c) for k, c in zip(keys, by)], *results)
