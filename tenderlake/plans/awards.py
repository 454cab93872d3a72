"""Awarded contracts against the current state of processes, per purchasing unit.

Awards are summed per process (or per process and supplier) before they meet the processes, so a
framework agreement with a third of all awards is one row by the time of the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import preset
from ..functions.parsing import strip_text, to_cents
from ..sources.tables import read_parquet_table
from .delta import _ORDER, _ROWS, cleaned_delta, cleaned_main, merge_state
from .reference_sql import CLEANED_DELTA_SQL, CLEANED_RECORDS_SQL, _t, with_views

UNIT = preset.UNIT_CODE


def _base_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Awards with an amount in the base currency, by stripped process code."""
    awards = read_parquet_table(spark, data_dir, "procurement_awards")
    counted = (F.col("Currency") == preset.BASE_CURRENCY) & F.col("Awarded_Amount").isNotNull()
    return awards.where(counted).withColumn("code", strip_text(F.col("Process_Code")))


def _processes(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_state(cleaned_main(spark, data_dir), cleaned_delta(spark, data_dir))


def award_gap_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unit, what its base-currency processes were estimated at and what was awarded for them.

    All of a unit's base-currency processes are counted, but only awarded ones enter the totals,
    each estimate once. A unit without awarded processes has null totals.
    """
    awarded = _base_awards(spark, data_dir).groupBy("code").agg(F.sum("Awarded_Amount").alias("awarded"))
    processes = _processes(spark, data_dir).where(F.col(preset.CURRENCY) == preset.BASE_CURRENCY)
    joined = processes.join(awarded, F.col(preset.CODE) == F.col("code"), "left")
    has_award = F.col("awarded").isNotNull()
    totals = joined.groupBy(UNIT).agg(
        F.count(F.lit(1)).alias("process_count"),
        F.count("awarded").alias("awarded_processes"),
        F.sum(F.when(has_award, to_cents(F.col(preset.AMOUNT)))).cast("decimal(38,2)").alias("estimated_total"),
        F.sum("awarded").cast("decimal(38,2)").alias("awarded_total"),
    )
    gap = (F.col("awarded_total") - F.col("estimated_total")).cast("decimal(38,2)")
    ratio = F.when(F.col("estimated_total") != 0, F.col("gap").cast("double") / F.col("estimated_total").cast("double"))
    return totals.withColumn("gap", gap).withColumn("gap_ratio", ratio)


def supplier_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unit, how its awarded base-currency money is spread over suppliers.

    ``concentration`` is the sum of the suppliers' squared shares, 1 for a single supplier. Only
    positive awards with a supplier code count, whatever currency the process was estimated in.
    """
    awards = _base_awards(spark, data_dir).where((F.col("Awarded_Amount") > 0) & F.col("Supplier_Code").isNotNull())
    per_process = awards.groupBy("code", "Supplier_Code").agg(F.sum("Awarded_Amount").alias("amount"))
    units = _processes(spark, data_dir).where(F.col(UNIT).isNotNull()).select(F.col(preset.CODE).alias("code"), UNIT)
    suppliers = per_process.join(units, "code").groupBy(UNIT, "Supplier_Code").agg(F.sum("amount").alias("amount"))
    share = F.col("amount").cast("double")
    # Among equal sums the least code wins: it is the first after the amount's negative.
    first = F.min(F.struct((-F.col("amount")).alias("less"), "Supplier_Code"))
    totals = suppliers.groupBy(UNIT).agg(
        F.count(F.lit(1)).alias("supplier_count"),
        F.sum("amount").cast("decimal(38,2)").alias("awarded_total"),
        first.alias("top"),
        F.sum(share * share).alias("squares"),
    )
    total = F.col("awarded_total").cast("double")
    return totals.select(
        UNIT,
        "supplier_count",
        "awarded_total",
        F.col("top.Supplier_Code").alias("top_supplier"),
        (-F.col("top.less").cast("double") / total).alias("top_share"),
        (F.col("squares") / (total * total)).alias("concentration"),
    )


# Reference SQL (DuckDB) stating what the queries above return.
_VIEWS = dict(
    main_clean=CLEANED_RECORDS_SQL,
    delta_clean=CLEANED_DELTA_SQL,
    all_rows=_ROWS,
    processes=f"""SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY CODIGO_PROCESO ORDER BY {_ORDER}) AS _rn
  FROM all_rows WHERE CODIGO_PROCESO IS NOT NULL AND CODIGO_PROCESO <> '') AS r WHERE _rn = 1""",
    awards=f"""SELECT {_t('Process_Code')} AS code, Supplier_Code, Awarded_Amount FROM procurement_awards
  WHERE Currency = 'DOP' AND Awarded_Amount IS NOT NULL""",
)

AWARD_GAP_BY_UNIT_SQL = with_views(
    """SELECT *, CAST(awarded_total - estimated_total AS DECIMAL(38,2)) AS gap,
  CAST(awarded_total - estimated_total AS DOUBLE) / NULLIF(CAST(estimated_total AS DOUBLE), 0) AS gap_ratio
FROM (SELECT CODIGO_UNIDAD_COMPRA, count(*) AS process_count, count(a.total) AS awarded_processes,
    CAST(sum(CAST(round(MONTO_ESTIMADO, 2) AS DECIMAL(18,2))) FILTER (WHERE a.total IS NOT NULL) AS DECIMAL(38,2)) AS estimated_total,
    CAST(sum(a.total) AS DECIMAL(38,2)) AS awarded_total
  FROM processes p LEFT JOIN (SELECT code, sum(Awarded_Amount) AS total FROM awards GROUP BY code) AS a ON a.code = p.CODIGO_PROCESO
  WHERE MONEDA = 'DOP' GROUP BY CODIGO_UNIDAD_COMPRA) AS g""",
    **_VIEWS,
)

SUPPLIER_CONCENTRATION_SQL = with_views(
    """SELECT CODIGO_UNIDAD_COMPRA, count(*) AS supplier_count, CAST(sum(amount) AS DECIMAL(38,2)) AS awarded_total,
  first(Supplier_Code ORDER BY amount DESC, Supplier_Code) AS top_supplier,
  CAST(max(amount) AS DOUBLE) / CAST(sum(amount) AS DOUBLE) AS top_share,
  sum(CAST(amount AS DOUBLE) * CAST(amount AS DOUBLE)) / (CAST(sum(amount) AS DOUBLE) * CAST(sum(amount) AS DOUBLE)) AS concentration
FROM (SELECT CODIGO_UNIDAD_COMPRA, Supplier_Code, sum(Awarded_Amount) AS amount
  FROM awards a JOIN processes p ON a.code = p.CODIGO_PROCESO
  WHERE Awarded_Amount > 0 AND Supplier_Code IS NOT NULL AND CODIGO_UNIDAD_COMPRA IS NOT NULL GROUP BY ALL) AS s
GROUP BY CODIGO_UNIDAD_COMPRA""",
    **_VIEWS,
)
