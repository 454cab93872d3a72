"""KPIs of the cleaned records: per-currency summaries, executive KPIs, cardinalities and shares.

Money is never summed across currencies; executive money KPIs use the base currency only.
Totals are exact: amounts are rounded to cents and summed as decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import preset
from ..functions.parsing import is_valid_amount, parse_amount, to_cents
from ..operators import profiling as prof
from ..operators.quantiles import exact_quantiles
from ..sources.tables import read_raw
from .cleaning import cleaned
from .reference_sql import CLEANED_RECORDS_SQL, with_views


def currency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per currency (null a group): rows, exact total in cents, mean and exact median."""
    clean = cleaned(spark, data_dir)
    a = F.col(preset.AMOUNT)
    agg = clean.groupBy(preset.CURRENCY).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(to_cents(a)).cast("decimal(38,2)").alias("total_amount"),
        F.avg(a).alias("mean_amount"),
    )
    med = exact_quantiles(clean, [preset.CURRENCY], preset.AMOUNT, [0.5], ["median_amount"])
    return prof.null_safe_join(agg, med, [preset.CURRENCY]).select(
        preset.CURRENCY, "row_count", "total_amount", "mean_amount", "median_amount"
    )


def executive_kpis_of(raw: DataFrame) -> DataFrame:
    """Executive KPIs from raw records: one pass for the counts and sums, one for the median."""
    a = parse_amount(F.col(preset.AMOUNT))
    parsed = raw.select(a.alias("a"), F.btrim(F.col(preset.CURRENCY), F.lit(preset.WHITESPACE)).alias("cur"))
    valid = is_valid_amount(F.col("a"))
    dop = valid & (F.col("cur") == preset.BASE_CURRENCY)
    agg = parsed.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(valid).alias("clean_rows"),
        F.count_if(dop).alias("dop_rows"),
        F.sum(F.when(dop, to_cents(F.col("a")))).cast("decimal(38,2)").alias("dop_total"),
        F.avg(F.when(dop, F.col("a"))).alias("dop_mean"),
    )
    med = exact_quantiles(parsed.where(dop), [], "a", [0.5], ["dop_median"])
    both = agg.join(med, on=F.lit(True), how="left")
    return both.select(
        "clean_rows",
        "dop_rows",
        F.coalesce(F.try_divide(F.col("dop_rows").cast("double"), F.col("clean_rows")), F.lit(0.0)).alias("dop_share"),
        "dop_total",
        "dop_mean",
        "dop_median",
        F.when(F.col("dop_median") != 0, F.col("dop_mean") / F.col("dop_median")).alias("mean_median_ratio"),
        F.coalesce(F.try_divide(F.col("clean_rows").cast("double"), F.col("raw_rows")), F.lit(0.0)).alias("retention"),
    )


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base-currency rows, share, total, mean, median, mean/median ratio and retention."""
    return executive_kpis_of(read_raw(spark, data_dir))


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null unit codes, modality names and statuses in the cleaned records."""
    counts = prof.distinct_counts(cleaned(spark, data_dir), [preset.UNIT_CODE, preset.MODALITY, preset.STATUS])
    return counts.select(
        F.col(preset.UNIT_CODE).alias("units"),
        F.col(preset.MODALITY).alias("modalities"),
        F.col(preset.STATUS).alias("statuses"),
    )


def flag_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per policy flag: true rows and their share of all cleaned rows (nulls in the denominator)."""
    clean = cleaned(spark, data_dir)
    agg = clean.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c)).alias(c) for c in preset.FLAG_COLUMNS])
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("flag_name"),
                F.col(c).alias("true_count"),
                F.coalesce(F.try_divide(F.col(c).cast("double"), F.col("_rows")), F.lit(0.0)).alias("share"),
            )
            for c in preset.FLAG_COLUMNS
        ]
    )
    return agg.select(F.explode(rows).alias("f")).select("f.flag_name", "f.true_count", "f.share")


def modality_concentration(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The three most frequent modalities (null a group) and their combined share of all rows."""
    counts = cleaned(spark, data_dir).groupBy(preset.MODALITY).agg(F.count(F.lit(1)).alias("row_count"))
    top = prof.top_values(counts, preset.MODALITY, "row_count", k)
    total = counts.agg(F.sum("row_count").alias("_all"))
    kept = top.agg(F.sum("row_count").alias("_kept"))
    share = total.crossJoin(kept).select(
        F.coalesce(F.try_divide(F.col("_kept").cast("double"), F.col("_all")), F.lit(0.0)).alias("combined_share")
    )
    return top.crossJoin(share).select("rank", preset.MODALITY, "row_count", "combined_share")


# Reference SQL (DuckDB) stating what the queries above return.
_clean = {"cleaned": CLEANED_RECORDS_SQL}

CURRENCY_SUMMARY_SQL = with_views(
    """SELECT MONEDA, count(*) AS row_count, CAST(sum(CAST(round(MONTO_ESTIMADO, 2) AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS total_amount,
  avg(MONTO_ESTIMADO) AS mean_amount, quantile_cont(MONTO_ESTIMADO, 0.5) AS median_amount FROM cleaned GROUP BY MONEDA""",
    **_clean,
)

EXECUTIVE_KPIS_SQL = with_views(
    """SELECT c.n AS clean_rows, c.dop AS dop_rows, coalesce(c.dop / NULLIF(c.n, 0), 0.0) AS dop_share, c.total AS dop_total,
  c.mean AS dop_mean, c.med AS dop_median, c.mean / NULLIF(c.med, 0) AS mean_median_ratio,
  coalesce(c.n / NULLIF(r.n, 0), 0.0) AS retention
FROM (SELECT count(*) AS n, count(*) FILTER (WHERE MONEDA = 'DOP') AS dop,
        CAST(sum(CAST(round(MONTO_ESTIMADO, 2) AS DECIMAL(18,2))) FILTER (WHERE MONEDA = 'DOP') AS DECIMAL(38,2)) AS total,
        avg(MONTO_ESTIMADO) FILTER (WHERE MONEDA = 'DOP') AS mean,
        quantile_cont(MONTO_ESTIMADO, 0.5) FILTER (WHERE MONEDA = 'DOP') AS med FROM cleaned) AS c,
     (SELECT count(*) AS n FROM procurement_raw) AS r""",
    **_clean,
)

CATEGORY_CARDINALITY_SQL = with_views(
    """SELECT count(DISTINCT CODIGO_UNIDAD_COMPRA) AS units, count(DISTINCT MODALIDAD) AS modalities, count(DISTINCT ESTADO_PROCESO) AS statuses
FROM cleaned""",
    **_clean,
)

FLAG_SHARES_SQL = with_views(
    "\nUNION ALL\n".join(
        f"""SELECT '{c}' AS flag_name, count(*) FILTER (WHERE {c}) AS true_count,
  coalesce(count(*) FILTER (WHERE {c}) / NULLIF(count(*), 0), 0.0) AS share FROM cleaned"""
        for c in preset.FLAG_COLUMNS
    ),
    **_clean,
)

MODALITY_CONCENTRATION_SQL = with_views(
    """SELECT rank, MODALIDAD, row_count, coalesce(sum(row_count) OVER () / NULLIF((SELECT count(*) FROM cleaned), 0), 0.0) AS combined_share
FROM (SELECT CAST(row_number() OVER (ORDER BY row_count DESC, MODALIDAD ASC NULLS LAST) AS INTEGER) AS rank, MODALIDAD, row_count
      FROM (SELECT MODALIDAD, count(*) AS row_count FROM cleaned GROUP BY MODALIDAD) AS g) AS r
WHERE rank <= 3""",
    **_clean,
)
