"""Runs of equal states on a key's time line.

A key may have any number of entries, even a third of all rows. So its time line is cut into days:
changes are found within each day and across the ends of days, and only one row per key and day is
ever put in order over the whole time line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .keys import materialize


def run_starts(entries: DataFrame, key: str, at: str, tie: str, state: str) -> DataFrame:
    """The first entry of each run of equal states, with ``until``, the time of the next run's first.

    A key's entries are ordered by ``at``, then ``tie``; no two may agree on both. ``state`` is a struct
    whose fields may be null, but not itself. The last run of a key has no ``until``.
    """
    entries = materialize(entries.select(key, at, tie, state).withColumn("_day", F.to_date(at)))
    within, across = Window.partitionBy(key, "_day").orderBy(at, tie), Window.partitionBy(key).orderBy("_day")
    ends = entries.groupBy(key, "_day").agg(F.max_by(state, F.struct(at, tie)).alias("_end"))
    before = ends.select(key, "_day", F.lag("_end").over(across).alias("_before"))
    compared = entries.withColumn("_last", F.lag(state).over(within)).join(before, [key, "_day"])
    starts = materialize(compared.where(~F.coalesce("_last", "_before").eqNullSafe(F.col(state))).select(key, at, tie, state, "_day"))

    following = starts.groupBy(key, "_day").agg(F.min(at).alias("_first")).select(key, "_day", F.lead("_first").over(across).alias("_next"))
    placed = starts.withColumn("_until", F.lead(at).over(within)).join(following, [key, "_day"])
    return placed.select(key, at, tie, state, F.coalesce("_until", "_next").alias("until"))
