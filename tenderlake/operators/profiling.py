"""Generic profiling operators: column profiles, distinct counts, summary statistics, top-k.

Several distinct counts in one ``agg`` make Catalyst copy every row once per counted column
(``Expand``). These operators instead stack the columns into (column, value) pairs and count
in two aggregations, so duplicates are removed map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .quantiles import exact_quantiles


def stack_columns(df: DataFrame, cols: Sequence[str], name: str = "column_name", value: str = "value") -> DataFrame:
    """One row per (input row, column): the column's name and its value as text."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(f"`{c}`").cast("string").alias(value)) for c in cols])
    return df.select(F.explode(pairs).alias("_kv")).select(f"_kv.{name}", f"_kv.{value}")


def distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row, one bigint column per input column: its number of distinct non-null values.

    Values compare as text, which keeps distinctness for the integer, date and text columns
    this is used on.
    """
    stacked = stack_columns(df, cols).where(F.col("value").isNotNull()).distinct()
    counted = stacked.groupBy("column_name").agg(F.count(F.lit(1)).alias("n"))
    return counted.agg(
        *[F.coalesce(F.max(F.when(F.col("column_name") == c, F.col("n"))), F.lit(0)).cast("bigint").alias(c) for c in cols]
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: type as read, non-null rows, null percentage (2 places, half to even) and
    exact distinct non-null values compared byte for byte.

    One pass: every (column, value) pair is counted, nulls included, so a column's null rows
    collapse into one group before the shuffle; the per-column figures follow from those
    counts. Columns of an empty input still get a row.
    """
    cols = df.columns
    types = dict(df.dtypes)
    pairs = stack_columns(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_column = pairs.groupBy("column_name").agg(
        F.sum("n").alias("_rows"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("non_null"),
        F.count("value").alias("distinct_values"),
    )
    names = df.sparkSession.createDataFrame([(c, types[c]) for c in cols], "column_name string, data_type string")
    joined = names.join(per_column, "column_name", "left")
    non_null = F.coalesce(F.col("non_null"), F.lit(0))
    null_pct = F.bround(F.try_divide((F.col("_rows") - non_null) * 100.0, F.col("_rows")).cast("double"), 2)
    return joined.select(
        "column_name",
        "data_type",
        non_null.cast("bigint").alias("non_null"),
        F.when(F.col("_rows") > 0, null_pct).alias("null_pct"),
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
    )


def describe_stats(values: DataFrame, value: str, prefix: str = "") -> DataFrame:
    """One row: count, mean, sample std (null under two values), min, exact p25/p50/p75, max."""
    v = F.col(value)
    base = values.where(v.isNotNull()).agg(
        F.count(v).alias(f"{prefix}count"),
        F.avg(v).alias(f"{prefix}mean"),
        F.stddev_samp(v).alias(f"{prefix}std"),
        F.min(v).alias(f"{prefix}min"),
        F.max(v).alias(f"{prefix}max"),
    )
    names = [f"{prefix}p25", f"{prefix}p50", f"{prefix}p75"]
    q = exact_quantiles(values, [], value, [0.25, 0.5, 0.75], names)
    return base.join(q, on=F.lit(True), how="left")


def top_values(counts: DataFrame, value: str, count: str, k: int, nulls_last: bool = True) -> DataFrame:
    """The ``k`` largest groups by ``count``, ties by ``value`` ascending, with their rank.

    ``orderBy().limit()`` plans as a per-task top-k merged on one task, which holds only
    ``k`` rows per input task.
    """
    order_value = F.col(value).asc_nulls_last() if nulls_last else F.col(value).asc_nulls_first()
    top = counts.orderBy(F.col(count).desc(), order_value).limit(k)
    w = Window.orderBy(F.col(count).desc(), order_value)
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` where null matches null (groups with a null key are real groups)."""
    r = right.select(*[F.col(f"`{c}`").alias(f"_r_{c}") if c in keys else F.col(f"`{c}`") for c in right.columns])
    cond: Column = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(r[f"_r_{k}"])
    joined = left.join(r, cond, how)
    return joined.drop(*[f"_r_{k}" for k in keys])
