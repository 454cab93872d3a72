"""Amounts of the saved fact in the base currency, at the rate in force on their date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import preset


def converted_totals(fact: DataFrame, rates: DataFrame) -> DataFrame:
    """Per year, all amounts of ``fact`` converted to the base currency.

    ``rates`` has ``Currency``, ``Rate_Date`` and ``Rate`` (decimal): one unit of the currency in the
    base currency from that date until its next rate. Base-currency amounts count as they are, even
    undated. Each converted amount is rounded to cents. Rows without an amount or a rate are counted
    as unconverted. A sum over no rows is null.

    Only the distinct days of the fact are looked up in the rates' ranges of dates; its rows then
    find their rate by currency and day.
    """
    period = Window.partitionBy("Currency").orderBy("Rate_Date")
    held = rates.select(F.col("Currency").alias("of"), "Rate", F.col("Rate_Date").alias("since"), F.lead("Rate_Date").over(period).alias("until"))
    days = fact.where((F.col("Currency") != preset.BASE_CURRENCY) & F.col("Publication_Date").isNotNull()).select("Currency", F.col("Publication_Date").alias("day")).distinct()
    in_force = (F.col("Currency") == F.col("of")) & (F.col("day") >= F.col("since")) & (F.col("until").isNull() | (F.col("day") < F.col("until")))
    daily = days.join(held, in_force).select("of", "day", "Rate")

    rows = fact.select("Year", "Currency", "Publication_Date", "Estimated_Amount")
    priced = rows.join(daily, (F.col("Currency") == F.col("of")) & (F.col("Publication_Date") == F.col("day")), "left")
    is_base = F.coalesce(F.col("Currency") == preset.BASE_CURRENCY, F.lit(False))
    exchanged = F.round(F.col("Estimated_Amount") * F.col("Rate"), 2).cast("decimal(38,2)")
    amount = F.when(is_base, F.col("Estimated_Amount").cast("decimal(38,2)")).otherwise(exchanged)
    return (
        priced.select("Year", is_base.alias("is_base"), amount.alias("amount"))
        .groupBy("Year")
        .agg(
            F.count("amount").alias("converted_rows"),
            F.count_if(F.col("amount").isNull()).alias("unconverted_rows"),
            F.sum("amount").cast("decimal(38,2)").alias("total_dop"),
            F.sum(F.when(~F.col("is_base"), F.col("amount"))).cast("decimal(38,2)").alias("foreign_dop"),
        )
    )
