"""Distinct counts of processes from small saved summaries instead of the fact's rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import preset
from ..session import fresh_path
from .warehouse_reports import dim, fact

#: A sketch holds 2 ** PRECISION registers: its estimates have a standard error of 0.8%.
PRECISION = 14
FLAGGED = dict(zip(["small_business_count", "women_business_count", "green_purchase_count", "joint_purchase_count"], preset.FACT_FLAGS, strict=True))


def daily_summary(rows: DataFrame) -> DataFrame:
    """Per day and modality: its rows, and a sketch of its process codes for every count.

    Sketches of any days can be united, so the summary answers for every range of days.
    """
    code = F.col("Process_Code")
    conditions = {"process_count": F.lit(True), "dop_count": F.col("Currency") == preset.BASE_CURRENCY} | {n: F.col(f) for n, f in FLAGGED.items()}
    sketches = [F.hll_sketch_agg(F.when(condition, code), PRECISION).alias(name) for name, condition in conditions.items()]
    return rows.where("Publication_Date is not null").groupBy(F.col("Publication_Date").alias("day"), "Modality_Name").agg(F.count(F.lit(1)).alias("row_count"), *sketches)


def rolling_counts(summary: DataFrame, months: int = 12) -> DataFrame:
    """Counts per modality over the ``months`` up to each month, from a daily summary."""
    names = ["process_count", "dop_count", *FLAGGED]
    united = lambda grouped: grouped.agg(F.sum("row_count").alias("row_count"), *[F.hll_union_agg(n).alias(n) for n in names])
    monthly = united(summary.groupBy(F.trunc("day", "month").alias("month"), "Modality_Name"))
    last = summary.agg(F.trunc(F.max("day"), "month").alias("last"))
    windows = F.explode(F.expr(f"sequence(month, least(last, add_months(month, {months - 1})), interval 1 month)")).alias("month_start")
    rolled = united(monthly.join(last, F.lit(True)).select(windows, "Modality_Name", "row_count", *names).groupBy("month_start", "Modality_Name"))
    return rolled.select("month_start", "Modality_Name", "row_count", *[F.hll_sketch_estimate(n).alias(n) for n in names])


def rolling_year_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process counts per modality over rolling twelve-month windows, from a saved daily summary."""
    names = dim(spark, data_dir, "wh_modality").select(F.col("Modality_Key").alias("_key"), "Modality_Name")
    rows = fact(spark, data_dir)
    path = fresh_path(spark, "daily_summary")
    daily_summary(rows.join(names, rows["Modality_Key"] == names["_key"], "left")).write.parquet(path)
    return rolling_counts(spark.read.parquet(path))
