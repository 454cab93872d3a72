"""Audit reports over the saved fact: spending concentration and amount outliers.

Both aggregate first (per unit and year, or per unit) so that the wide fact is scanned once
and only small per-group tables are joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import preset
from ..functions.parsing import is_valid_amount
from ..operators.cleaning import parse_records
from ..operators.quantiles import exact_quantiles
from ..sources.tables import read_raw
from .warehouse_reports import AMOUNT, CODE, _base_amounts, fact

# Scale factor that turns a median absolute deviation into a normal standard deviation.
MAD_TO_SIGMA = 1.4826


def unit_concentration_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, how concentrated base-currency spending is across purchasing units.

    Over base-currency rows with an amount, a year and a unit key: dop_total, active_units
    (units with such rows), hhi (the Herfindahl-Hirschman index, the sum of squared unit
    shares of the year's total, from 1/units for even spending to 1 for one unit), and
    top_unit_share (the largest unit's share). Years whose total is 0 get null shares.
    """
    base = _base_amounts(fact(spark, data_dir)).where(F.col("Year").isNotNull() & F.col("Unit_Key").isNotNull())
    per_unit = base.groupBy("Year", "Unit_Key").agg(F.sum(AMOUNT).alias("t"))
    per_year = per_unit.groupBy("Year").agg(
        F.sum("t").cast("decimal(38,2)").alias("dop_total"),
        F.count(F.lit(1)).alias("active_units"),
        F.sum(F.col("t").cast("double") * F.col("t").cast("double")).alias("_sq"),
        F.max("t").alias("_top"),
    )
    total = F.col("dop_total").cast("double")
    return per_year.select(
        "Year",
        "dop_total",
        "active_units",
        F.when(total != 0, F.col("_sq") / (total * total)).alias("hhi"),
        F.when(total != 0, F.col("_top").cast("double") / total).alias("top_unit_share"),
    )


def amount_outliers(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """Base-currency fact rows whose amount lies far above their unit's usual amounts.

    Per unit key: the exact median of its base-currency amounts and the median absolute
    deviation from it (MAD). A row's robust z-score is (amount - median) / (1.4826 * MAD);
    rows scoring above ``threshold`` are returned, with their unit's median and MAD. Units
    whose MAD is 0 have no spread to measure against and return no rows.
    """
    base = _base_amounts(fact(spark, data_dir)).where(F.col("Unit_Key").isNotNull())
    rows = base.select("Fact_ID", CODE, "Unit_Key", F.col(AMOUNT).cast("double").alias("amount"))
    med = exact_quantiles(rows, ["Unit_Key"], "amount", [0.5], ["unit_median"])
    with_med = rows.join(med, "Unit_Key")
    dev = with_med.select("Unit_Key", F.abs(F.col("amount") - F.col("unit_median")).alias("dev"))
    mad = exact_quantiles(dev, ["Unit_Key"], "dev", [0.5], ["unit_mad"])
    scored = with_med.join(mad, "Unit_Key").where(F.col("unit_mad") > 0)
    z = (F.col("amount") - F.col("unit_median")) / (F.lit(MAD_TO_SIGMA) * F.col("unit_mad"))
    return scored.select("Fact_ID", CODE, "Unit_Key", "amount", "unit_median", "unit_mad", z.alias("robust_z")).where(
        F.col("robust_z") > threshold
    )


def process_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each process code got to: raw extract, staging, rebuilt fact and saved fact.

    Both sides are marked and counted in one grouping, so a code on any number of rows is reduced in
    every task before the shuffle. An empty code counts as none, which is a code of its own.
    """
    raw = parse_records(read_raw(spark, data_dir))
    code, kept = F.nullif(F.col(preset.CODE), F.lit("")), is_valid_amount(F.col(preset.AMOUNT))
    loaded = kept & code.isNotNull() & F.col(preset.UNIT_CODE).isNotNull()
    stages = {"raw_rows": F.lit(True), "rejected_rows": ~kept, "staged_rows": kept, "loaded_rows": loaded}
    marked = raw.select(code.alias(CODE), *[c.alias(n) for n, c in stages.items()], F.lit(False).alias("saved_rows"))
    saved = fact(spark, data_dir).select(F.nullif(F.col(CODE), F.lit("")).alias(CODE), *[F.lit(False).alias(n) for n in stages], F.lit(True).alias("saved_rows"))
    counts = marked.unionByName(saved).groupBy(CODE).agg(*[F.count_if(n).alias(n) for n in (*stages, "saved_rows")])
    lost = {"raw_rows": "saved only", "staged_rows": "rejected", "loaded_rows": "not loaded", "saved_rows": "new"}
    outcome = F.coalesce(*[F.when(F.col(n) == 0, F.lit(name)) for n, name in lost.items()], F.lit("kept"))
    return counts.withColumn("outcome", outcome)


# Reference SQL (DuckDB) stating what the queries above return.
_BASE = "Currency = 'DOP' AND Estimated_Amount IS NOT NULL"

UNIT_CONCENTRATION_BY_YEAR_SQL = f"""SELECT Year, CAST(sum(t) AS DECIMAL(38,2)) AS dop_total, count(*) AS active_units,
  sum(CAST(t AS DOUBLE) * CAST(t AS DOUBLE)) / NULLIF(CAST(sum(t) AS DOUBLE) * CAST(sum(t) AS DOUBLE), 0) AS hhi,
  CAST(max(t) AS DOUBLE) / NULLIF(CAST(sum(t) AS DOUBLE), 0) AS top_unit_share
FROM (SELECT Year, Unit_Key, sum(Estimated_Amount) AS t FROM wh_fact
      WHERE {_BASE} AND Year IS NOT NULL AND Unit_Key IS NOT NULL GROUP BY Year, Unit_Key) AS u
GROUP BY Year"""

AMOUNT_OUTLIERS_SQL = f"""WITH r AS (SELECT Fact_ID, Process_Code, Unit_Key, CAST(Estimated_Amount AS DOUBLE) AS amount FROM wh_fact
  WHERE {_BASE} AND Unit_Key IS NOT NULL),
m AS (SELECT Unit_Key, quantile_cont(amount, 0.5) AS unit_median FROM r GROUP BY Unit_Key),
d AS (SELECT r.Unit_Key, quantile_cont(abs(r.amount - m.unit_median), 0.5) AS unit_mad FROM r JOIN m USING (Unit_Key) GROUP BY r.Unit_Key)
SELECT * FROM (SELECT r.Fact_ID, r.Process_Code, r.Unit_Key, r.amount, m.unit_median, d.unit_mad,
    (r.amount - m.unit_median) / ({MAD_TO_SIGMA} * d.unit_mad) AS robust_z
  FROM r JOIN m USING (Unit_Key) JOIN d USING (Unit_Key) WHERE d.unit_mad > 0) AS s
WHERE robust_z > 10.0"""
