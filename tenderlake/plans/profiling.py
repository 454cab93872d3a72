"""Profiling of the raw extract and of the cleaned amounts.

Raw profiles look at values exactly as exported (only missing-value tokens nulled); amount
profiles parse amounts as cleaning does. Each function takes ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import preset
from ..functions.parsing import is_valid_amount, parse_amount, parse_date, strip_text
from ..operators import profiling as prof
from ..operators.quantiles import exact_quantiles
from ..sources.tables import read_raw
from .cleaning import cleaned
from .reference_sql import CLEANED_RECORDS_SQL, PARSED_RECORDS_SQL, RAW_RECORDS_SQL, with_views


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and the column names in the input's own order."""
    raw = read_raw(spark, data_dir)
    cols = raw.columns
    return raw.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count",
        F.lit(len(cols)).cast("int").alias("column_count"),
        F.array(*[F.lit(c) for c in cols]).alias("column_names"),
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: type, non-null count, null percentage and exact distinct values."""
    return prof.column_profile(read_raw(spark, data_dir))


def raw_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest parseable publication date over every raw row."""
    d = parse_date(F.col(preset.PUBLISHED))
    return read_raw(spark, data_dir).select(d.alias("d")).agg(F.min("d").alias("first_date"), F.max("d").alias("last_date"))


def currency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per currency exactly as written (unstripped, case kept), null one group."""
    return read_raw(spark, data_dir).groupBy(preset.CURRENCY).agg(F.count(F.lit(1)).alias("row_count"))


def top_modalities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most frequent raw modalities as written, nulls excluded, ties by value."""
    counts = (
        read_raw(spark, data_dir)
        .where(F.col(preset.MODALITY).isNotNull())
        .groupBy(preset.MODALITY)
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    return prof.top_values(counts, preset.MODALITY, "row_count", k).select("rank", preset.MODALITY, "row_count")


def amount_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw amounts that are negative, zero, missing or unparseable, and extreme."""
    a = parse_amount(F.col(preset.AMOUNT))
    return read_raw(spark, data_dir).select(a.alias("a")).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("a") < 0).alias("negative_amounts"),
        F.count_if(F.col("a") == 0).alias("zero_amounts"),
        F.count_if(F.col("a").isNull()).alias("null_amounts"),
        F.count_if(F.col("a") >= F.lit(float(preset.AMOUNT_CEILING))).alias("extreme_amounts"),
    )


def amount_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of cleaned amounts, currencies mixed."""
    s = prof.describe_stats(cleaned(spark, data_dir), preset.AMOUNT)
    return s.select(
        F.col("count").alias("count_amount"),
        F.col("mean").alias("mean_amount"),
        F.col("std").alias("std_amount"),
        F.col("min").alias("min_amount"),
        "p25",
        "p50",
        "p75",
        F.col("max").alias("max_amount"),
    )


def describe_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight amount statistics of raw (every parsed amount) and cleaned data side by side."""
    raw = read_raw(spark, data_dir).select(parse_amount(F.col(preset.AMOUNT)).alias("a"))
    clean = raw.where(is_valid_amount(F.col("a")))
    r = prof.describe_stats(raw, "a", "r_")
    c = prof.describe_stats(clean, "a", "c_")
    both = r.crossJoin(c)
    metrics = [("count", "count"), ("mean", "mean"), ("std", "std"), ("min", "min"), ("25%", "p25"), ("50%", "p50"), ("75%", "p75"), ("max", "max")]
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("metric"),
                F.col(f"r_{s}").cast("double").alias("raw"),
                F.col(f"c_{s}").cast("double").alias("cleaned"),
            )
            for m, s in metrics
        ]
    )
    return both.select(F.explode(rows).alias("m")).select("m.metric", "m.raw", "m.cleaned")


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned amounts per currency over powers of ten (bucket 0 holds amounts below 10)."""
    a = F.col(preset.AMOUNT)
    bucket = F.when(a < 10, F.lit(0)).otherwise(F.floor(F.log10(a))).cast("int")
    return (
        cleaned(spark, data_dir)
        .select(preset.CURRENCY, a.alias("a"), bucket.alias("bucket"))
        .groupBy(preset.CURRENCY, "bucket")
        .agg(F.count(F.lit(1)).alias("row_count"), F.min("a").alias("min_amount"), F.max("a").alias("max_amount"))
    )


def amount_quantiles_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact deciles and quartiles of cleaned amounts per currency, null currency a group."""
    clean = cleaned(spark, data_dir)
    counts = clean.groupBy(preset.CURRENCY).agg(F.count(F.lit(1)).alias("row_count"))
    names = ["p10", "p25", "p50", "p75", "p90"]
    q = exact_quantiles(clean, [preset.CURRENCY], preset.AMOUNT, [0.1, 0.25, 0.5, 0.75, 0.9], names)
    return prof.null_safe_join(counts, q, [preset.CURRENCY]).select(preset.CURRENCY, "row_count", *names)


def duplicate_processes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stripped process codes on two or more raw rows, with row and distinct-content counts.

    Rows are first counted per (code, full raw row), which collapses exact repeats map-side;
    the second aggregation then has one row per distinct content.
    """
    raw = read_raw(spark, data_dir)
    code = strip_text(F.col(preset.CODE)).alias("_code")
    per_content = (
        raw.select(code, *[F.col(c) for c in preset.SOURCE_COLUMNS])
        .where(F.col("_code").isNotNull() & (F.col("_code") != ""))
        .groupBy("_code", *preset.SOURCE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_content.groupBy("_code")
        .agg(F.sum("n").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("row_count") >= 2)
        .select(F.col("_code").alias(preset.CODE), "row_count", "distinct_rows")
    )


def unit_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit codes seen under two or more distinct names, with the names in code-point order."""
    names = (
        cleaned(spark, data_dir)
        .where(F.col(preset.UNIT_CODE).isNotNull() & F.col(preset.UNIT_NAME).isNotNull())
        .select(preset.UNIT_CODE, preset.UNIT_NAME)
        .distinct()
    )
    return (
        names.groupBy(preset.UNIT_CODE)
        .agg(F.count(F.lit(1)).alias("name_count"), F.array_sort(F.collect_list(preset.UNIT_NAME)).alias("names"))
        .where(F.col("name_count") >= 2)
    )


def unit_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unit: rows, first and last publication date and distinct active years."""
    per_year = (
        cleaned(spark, data_dir)
        .where(F.col(preset.UNIT_CODE).isNotNull())
        .groupBy(preset.UNIT_CODE, "YEAR")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min(preset.PUBLISHED).alias("first_date"),
            F.max(preset.PUBLISHED).alias("last_date"),
        )
    )
    return per_year.groupBy(preset.UNIT_CODE).agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count("YEAR").alias("active_years"),
    )


def small_business_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unit: rows, rows directed to small businesses and to women-led ones, and the share."""
    return (
        cleaned(spark, data_dir)
        .where(F.col(preset.UNIT_CODE).isNotNull())
        .groupBy(preset.UNIT_CODE)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("DIRIGIDO_MIPYMES")).alias("mipymes_rows"),
            F.count_if(F.col("DIRIGIDO_MIPYMES_MUJERES")).alias("women_rows"),
        )
        .withColumn("mipymes_share", (F.col("mipymes_rows") / F.col("row_count")).cast("double"))
    )


APPROX_ACCURACY = 10_000  # rank error at most n / accuracy, well inside 1% of n


def approx_amount_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of cleaned amounts in one pass with bounded rank error (mergeable sketches)."""
    a = F.col(preset.AMOUNT)
    q = F.percentile_approx(a, [0.25, 0.5, 0.75], APPROX_ACCURACY)
    return (
        cleaned(spark, data_dir)
        .agg(F.count(F.lit(1)).alias("row_count"), q.alias("q"))
        .select("row_count", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))
    )


def approx_median_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unit, the base-currency row count and a median with bounded rank error."""
    return (
        cleaned(spark, data_dir)
        .where(F.col(preset.UNIT_CODE).isNotNull() & (F.col(preset.CURRENCY) == preset.BASE_CURRENCY))
        .groupBy(preset.UNIT_CODE)
        .agg(
            F.count(F.lit(1)).alias("dop_rows"),
            F.percentile_approx(F.col(preset.AMOUNT), 0.5, APPROX_ACCURACY).alias("approx_median"),
        )
    )


# Reference SQL (DuckDB) stating what the queries above return.
_raw = {"raw": RAW_RECORDS_SQL}
_clean = {"cleaned": CLEANED_RECORDS_SQL}

COLUMN_PROFILE_SQL = with_views(
    "\nUNION ALL\n".join(
        f"""SELECT '{c}' AS column_name, 'string' AS data_type, count({c}) AS non_null,
  CAST(round_even(100.0 * (count(*) - count({c})) / NULLIF(count(*), 0), 2) AS DOUBLE) AS null_pct,
  count(DISTINCT {c}) AS distinct_values FROM raw"""
        for c in preset.SOURCE_COLUMNS
    ),
    **_raw,
)

RAW_DATE_RANGE_SQL = with_views("SELECT min(FECHA_PUBLICACION) AS first_date, max(FECHA_PUBLICACION) AS last_date FROM parsed", parsed=PARSED_RECORDS_SQL)

CURRENCY_COUNTS_SQL = with_views("SELECT MONEDA, count(*) AS row_count FROM raw GROUP BY MONEDA", **_raw)

TOP_MODALITIES_SQL = with_views(
    """SELECT CAST(row_number() OVER (ORDER BY row_count DESC, MODALIDAD) AS INTEGER) AS rank, MODALIDAD, row_count
FROM (SELECT MODALIDAD, count(*) AS row_count FROM raw WHERE MODALIDAD IS NOT NULL GROUP BY MODALIDAD) AS c
ORDER BY rank LIMIT 10""",
    **_raw,
)

AMOUNT_QUALITY_SQL = with_views(
    """SELECT count(*) AS raw_rows, count(*) FILTER (WHERE MONTO_ESTIMADO < 0) AS negative_amounts,
  count(*) FILTER (WHERE MONTO_ESTIMADO = 0) AS zero_amounts, count(*) FILTER (WHERE MONTO_ESTIMADO IS NULL) AS null_amounts,
  count(*) FILTER (WHERE MONTO_ESTIMADO >= 100000000000) AS extreme_amounts FROM parsed""",
    parsed=PARSED_RECORDS_SQL,
)

AMOUNT_DESCRIBE_SQL = with_views(
    """SELECT count(MONTO_ESTIMADO) AS count_amount, avg(MONTO_ESTIMADO) AS mean_amount, stddev_samp(MONTO_ESTIMADO) AS std_amount,
  min(MONTO_ESTIMADO) AS min_amount, quantile_cont(MONTO_ESTIMADO, 0.25) AS p25, quantile_cont(MONTO_ESTIMADO, 0.5) AS p50,
  quantile_cont(MONTO_ESTIMADO, 0.75) AS p75, max(MONTO_ESTIMADO) AS max_amount FROM cleaned""",
    **_clean,
)

AMOUNT_HISTOGRAM_SQL = with_views(
    """SELECT MONEDA, CAST(CASE WHEN MONTO_ESTIMADO < 10 THEN 0 ELSE floor(log10(MONTO_ESTIMADO)) END AS INTEGER) AS bucket,
  count(*) AS row_count, min(MONTO_ESTIMADO) AS min_amount, max(MONTO_ESTIMADO) AS max_amount
FROM cleaned GROUP BY 1, 2""",
    **_clean,
)

AMOUNT_QUANTILES_BY_CURRENCY_SQL = with_views(
    """SELECT MONEDA, count(*) AS row_count, quantile_cont(MONTO_ESTIMADO, 0.1) AS p10, quantile_cont(MONTO_ESTIMADO, 0.25) AS p25,
  quantile_cont(MONTO_ESTIMADO, 0.5) AS p50, quantile_cont(MONTO_ESTIMADO, 0.75) AS p75, quantile_cont(MONTO_ESTIMADO, 0.9) AS p90
FROM cleaned GROUP BY MONEDA""",
    **_clean,
)

DUPLICATE_PROCESSES_SQL = with_views(
    """SELECT code AS CODIGO_PROCESO, count(*) AS row_count,
  count(DISTINCT (CODIGO_PROCESO, CODIGO_UNIDAD_COMPRA, UNIDAD_COMPRA, MODALIDAD, TIPO_EXCEPCION, CARATULA, ESTADO_PROCESO, MONEDA,
    MONTO_ESTIMADO, FECHA_PUBLICACION, HORA_PUBLICACION, DIRIGIDO_MIPYMES, DIRIGIDO_MIPYMES_MUJERES, OBJETO_PROCESO,
    DECRETO_PRESIDENCIAL, COMPRA_VERDE, COMPRA_CONJUNTA, URL)) AS distinct_rows
FROM (SELECT *, trim(CODIGO_PROCESO, {ws}) AS code FROM raw) AS r
WHERE code IS NOT NULL AND code <> '' GROUP BY code HAVING count(*) >= 2""".replace(
        "{ws}", " || ".join(f"chr({ord(c)})" for c in preset.WHITESPACE)
    ),
    **_raw,
)

UNIT_NAME_VARIANTS_SQL = with_views(
    """SELECT CODIGO_UNIDAD_COMPRA, count(DISTINCT UNIDAD_COMPRA) AS name_count, list_sort(list(DISTINCT UNIDAD_COMPRA)) AS names
FROM cleaned WHERE CODIGO_UNIDAD_COMPRA IS NOT NULL AND UNIDAD_COMPRA IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT UNIDAD_COMPRA) >= 2""",
    **_clean,
)

UNIT_ACTIVITY_SPAN_SQL = with_views(
    """SELECT CODIGO_UNIDAD_COMPRA, count(*) AS row_count, min(FECHA_PUBLICACION) AS first_date, max(FECHA_PUBLICACION) AS last_date,
  count(DISTINCT YEAR) AS active_years FROM cleaned WHERE CODIGO_UNIDAD_COMPRA IS NOT NULL GROUP BY 1""",
    **_clean,
)

SMALL_BUSINESS_BY_UNIT_SQL = with_views(
    """SELECT CODIGO_UNIDAD_COMPRA, count(*) AS row_count, count(*) FILTER (WHERE DIRIGIDO_MIPYMES) AS mipymes_rows,
  count(*) FILTER (WHERE DIRIGIDO_MIPYMES_MUJERES) AS women_rows,
  count(*) FILTER (WHERE DIRIGIDO_MIPYMES) / count(*) AS mipymes_share
FROM cleaned WHERE CODIGO_UNIDAD_COMPRA IS NOT NULL GROUP BY 1""",
    **_clean,
)

DATASET_OVERVIEW_SQL = (
    "SELECT count(*) AS row_count, CAST(18 AS INTEGER) AS column_count, ["
    + ", ".join(f"'{c}'" for c in preset.SOURCE_COLUMNS)
    + "] AS column_names FROM procurement_raw"
)
