"""The versioned history of every process over both extracts.

A process may have any number of states, even a third of all rows. So its time line is cut into
days: changes are found within each day and across the ends of days, and versions are numbered the
same way. Only one row per process and day is ever put in order over the whole time line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import preset
from ..operators.keys import materialize
from ..session import fresh_path
from .delta import STATE_COLUMNS, cleaned_delta, cleaned_main

FIRST_DAY = "0001-01-01"


def versions(rows: DataFrame) -> DataFrame:
    """Versions of every process's status and amount, from cleaned records with their stamps.

    Rows without a stamp come first. Of rows with equal code and stamp, the greatest counts, column
    by column. A state that repeats the one before starts no version; one that returns later does.
    """
    code, stamp = F.col(preset.CODE), F.col(preset.EXTRACTED_AT)
    greatest = F.max(F.struct(*STATE_COLUMNS))
    keyed = rows.where(code.isNotNull() & (code != "")).groupBy(code.alias("_code"), stamp.alias("_stamp")).agg(greatest.alias("_r"))
    day = F.coalesce(F.to_date("_stamp"), F.lit(FIRST_DAY).cast("date"))
    state = F.struct(F.col(f"_r.{preset.STATUS}").alias("status"), F.col(f"_r.{preset.AMOUNT}").alias("amount"))
    states = materialize(keyed.select("_code", "_stamp", day.alias("_day"), state.alias("_state")))

    within, across = Window.partitionBy("_code", "_day").orderBy("_stamp"), Window.partitionBy("_code").orderBy("_day")
    order = F.struct(F.col("_stamp").isNotNull(), "_stamp")
    ends = states.groupBy("_code", "_day").agg(F.max_by("_state", order).alias("_end"))
    before = ends.select("_code", "_day", F.lag("_end").over(across).alias("_before"))
    compared = states.withColumn("_last", F.lag("_state").over(within)).join(before, ["_code", "_day"])
    changed = materialize(compared.where(~F.coalesce("_last", "_before").eqNullSafe(F.col("_state"))).select("_code", "_stamp", "_day", "_state"))

    daily = changed.groupBy("_code", "_day").agg(F.count(F.lit(1)).alias("_n"), F.min("_stamp").alias("_first"))
    earlier = F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = daily.select("_code", "_day", earlier.alias("_earlier"), F.lead("_first").over(across).alias("_next"))
    numbered = changed.withColumns({"_number": F.row_number().over(within), "_until": F.lead("_stamp").over(within)}).join(placed, ["_code", "_day"])
    until = F.coalesce("_until", "_next")
    return numbered.select(
        F.col("_code").alias(preset.CODE),
        (F.col("_earlier") + F.col("_number")).cast("int").alias("version"),
        F.col("_state.status").alias(preset.STATUS),
        F.col("_state.amount").alias(preset.AMOUNT),
        F.col("_stamp").alias("valid_from"),
        until.alias("valid_to"),
        until.isNull().alias("is_current"),
    )


def process_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which status and amount each process had from when to when, written as a table."""
    path = fresh_path(spark, "process_history")
    versions(cleaned_main(spark, data_dir).unionByName(cleaned_delta(spark, data_dir))).write.parquet(path)
    return spark.read.parquet(path)
