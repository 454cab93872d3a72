"""Spending of purchasing units over time: rolling years, and runs of purchases that may be split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import preset
from ..functions.parsing import to_cents
from ..session import fresh_path
from ..sources.tables import read_parquet_table
from .delta import cleaned_delta, cleaned_main, merge_state
from .warehouse_reports import dim, fact


def date_dimension(spans: DataFrame) -> DataFrame:
    """One row per calendar day from ``first`` to ``last``, the only row of ``spans``."""
    day = F.col("Date")
    days = spans.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("Date"))
    parts = {"Year": F.year(day), "Quarter": F.quarter(day), "Month": F.month(day), "Day": F.dayofmonth(day), "Weekday": F.weekday(day) + 1}
    return days.select("Date", *[c.cast("int").alias(n) for n, c in parts.items()], F.trunc(day, "month").alias("Month_Start"))


def rolling_years(amounts: DataFrame, dates: DataFrame) -> DataFrame:
    """Each unit's total over the twelve months up to every month of a date dimension.

    ``amounts`` has ``Unit_Code``, ``Publication_Date`` and ``Estimated_Amount``. Months without rows
    count as 0, so all units have the same months.
    """
    monthly = amounts.groupBy("Unit_Code", F.trunc("Publication_Date", "month").alias("month_start")).agg(F.sum("Estimated_Amount").alias("total"))
    span = dates.agg(F.min("Month_Start").alias("first"), F.max("Month_Start").alias("last"))
    months = F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month_start")
    units = monthly.select("Unit_Code").distinct()
    grid = units.join(span, F.lit(True)).select("Unit_Code", months)
    unit = Window.partitionBy("Unit_Code").orderBy("month_start")
    filled = grid.join(monthly, ["Unit_Code", "month_start"], "left").withColumn("month_total", F.coalesce("total", F.lit(0)).cast("decimal(38,2)"))
    year = F.sum("month_total").over(unit.rowsBetween(-11, 0)).cast("decimal(38,2)")
    rolled = filled.withColumn("rolling_total", F.when(F.row_number().over(unit) >= 12, year))
    previous = rolled.withColumn("previous_rolling", F.lag("rolling_total", 12).over(unit))
    change = F.try_divide((F.col("rolling_total") - F.col("previous_rolling")).cast("double"), F.col("previous_rolling").cast("double"))
    return previous.select("Unit_Code", "month_start", "month_total", "rolling_total", "previous_rolling", change.alias("change"))


def unit_rolling_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit's base-currency amount over rolling twelve-month windows, and its change in a year."""
    units = dim(spark, data_dir, "wh_unit").select("Unit_Key", "Unit_Code")
    counted = (F.col("Currency") == preset.BASE_CURRENCY) & F.col("Estimated_Amount").isNotNull() & F.col("Publication_Date").isNotNull()
    amounts = fact(spark, data_dir).where(counted).join(units, "Unit_Key")
    path = fresh_path(spark, "date_dimension")
    date_dimension(amounts.agg(F.min("Publication_Date").alias("first"), F.max("Publication_Date").alias("last"))).write.parquet(path)
    return rolling_years(amounts, spark.read.parquet(path))


def split_purchases(processes: DataFrame, thresholds: DataFrame, window_days: int = 5) -> DataFrame:
    """Runs of small purchases, close in time, that together reach the limit each stays below.

    ``processes`` are cleaned records, one per process; ``thresholds`` has ``Year``, ``Modality_Name``
    and ``Value_Limit``. A run holds all such purchases of one unit, modality and object within
    ``window_days`` of its first, unless an earlier run holds them too; runs may overlap.

    Purchases are summed by day first, so a unit has no more rows to put in order than there are days.
    """
    limits = thresholds.groupBy(F.col("Year").alias("YEAR"), F.lower("Modality_Name").alias(preset.MODALITY)).agg(F.min("Value_Limit").alias("value_limit")).where("value_limit is not null")
    base = (F.col(preset.CURRENCY) == preset.BASE_CURRENCY) & F.col(preset.UNIT_CODE).isNotNull() & F.col(preset.PUBLISHED).isNotNull() & (F.trim(preset.OBJECT) != "")
    lowered = {c: F.lower(c) for c in (preset.MODALITY, preset.OBJECT)} | {"_amount": to_cents(F.col(preset.AMOUNT))}
    small = processes.where(base).withColumns(lowered).join(limits, ["YEAR", preset.MODALITY]).where("_amount < value_limit")

    group = [preset.UNIT_CODE, preset.MODALITY, preset.OBJECT]
    daily = small.groupBy(*group, F.col(preset.PUBLISHED).alias("first_date"), "value_limit").agg(F.sum("_amount").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    ordered = Window.partitionBy(*group).orderBy(F.unix_date("first_date"))
    ahead = ordered.rangeBetween(0, window_days)
    runs = daily.select(
        *group,
        "first_date",
        F.max("first_date").over(ahead).alias("last_date"),
        F.sum("_n").over(ahead).alias("process_count"),
        F.sum("_sum").over(ahead).cast("decimal(38,2)").alias("run_total"),
        "value_limit",
    )
    before = F.lag("last_date").over(ordered)
    return runs.withColumn("_before", before).where("(_before is null or last_date > _before) and run_total >= value_limit").drop("_before")


def split_purchase_candidates(spark: SparkSession, data_dir: str, window_days: int = 5) -> DataFrame:
    """Possible split purchases in the current state of processes."""
    state = merge_state(cleaned_main(spark, data_dir), cleaned_delta(spark, data_dir))
    return split_purchases(state, read_parquet_table(spark, data_dir, "procurement_thresholds"), window_days)
