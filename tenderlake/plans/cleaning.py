"""Cleaning jobs over the raw extract: ingest, clean and write, and the cleaning audit.

Every function here takes ``(spark, data_dir)``, where ``data_dir`` holds the extract and the
saved warehouse as Parquet tables, and returns a DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import preset
from ..functions.parsing import is_valid_amount, parse_amount
from ..operators import cleaning as ops
from ..operators.cleaning import clean_records, rejected_rows as removed_rows, staging_schema
from ..session import fresh_path
from ..sources.contracts import ContractError, presence, require_source
from .reference_sql import CLEANED_RECORDS_SQL, PARSED_RECORDS_SQL, RAW_RECORDS_SQL, amount_sql, with_views
from ..sources.tables import read_csv_raw, read_parquet_table, read_processed_csv, read_raw, write_csv

log = logging.getLogger(__name__)


def raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw extract read by column name as text, with missing-value tokens as nulls."""
    return read_raw(spark, data_dir)


def source_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence of each of the 18 required source columns; raises naming every missing one."""
    df = read_parquet_table(spark, data_dir, "procurement_raw")
    require_source(df)
    return presence(spark, df.columns)


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, cleaned procurement records (lazy: one fused scan-filter-project stage)."""
    return clean_records(read_raw(spark, data_dir))


def run_etl(raw: DataFrame, output_path: str, fmt: str = "csv") -> dict[str, int]:
    """Clean ``raw`` and write the cleaned rows, replacing earlier output.

    Checks the source contract before anything is read, warns about unrecognised flag
    values, and returns the raw, kept, removed and zero-amount row counts, gathered in the
    same pass as the write.
    """
    require_source(raw)
    for row in ops.unexpected_flag_values(raw).groupBy("column_name").agg(
        F.array_sort(F.collect_list("value")).alias("values")
    ).collect():
        log.warning("unexpected values in %s will become null: %s", row.column_name, ", ".join(row["values"]))
    from ..operators.cleaning import parse_records
    from pyspark.sql import Observation

    parsed = parse_records(raw)
    valid = is_valid_amount(F.col(preset.AMOUNT))
    obs = Observation("etl")
    observed = parsed.observe(
        obs,
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(valid).alias("clean_rows"),
        F.count_if(valid & (F.col(preset.AMOUNT) == 0)).alias("zero_amount_rows"),
    ).where(valid)
    if fmt == "csv":
        write_csv(observed, output_path)
    else:
        observed.write.mode("overwrite").format(fmt).save(output_path)
    m = obs.get
    counts = {
        "raw_rows": int(m["raw_rows"]),
        "clean_rows": int(m["clean_rows"]),
        "removed_rows": int(m["raw_rows"] - m["clean_rows"]),
        "zero_amount_rows": int(m["zero_amount_rows"]),
    }
    log.info("cleaned %s", counts)
    return counts


def etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw extract, write it as headed CSV, and read the written file back typed."""
    out = fresh_path(spark, "cleaned")
    run_etl(read_raw(spark, data_dir), out, fmt="csv")
    return read_processed_csv(spark, out, staging_schema_for_cleaned())


def staging_schema_for_cleaned():
    """Types of the 21 cleaned columns (amounts as doubles, before conversion to cents)."""
    from pyspark.sql import types as T

    schema = staging_schema()
    return T.StructType(
        [T.StructField(f.name, T.DoubleType() if f.name == preset.AMOUNT else f.dataType, True) for f in schema.fields]
    )


def etl_job_from_csv(spark: SparkSession, csv_path: str, output_path: str) -> dict[str, int]:
    """The same job for the portal's CSV export."""
    return run_etl(read_csv_raw(spark, csv_path), output_path)


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows removed by cleaning, each with the first removal reason that applies."""
    return removed_rows(read_raw(spark, data_dir))


def rejection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removed rows per removal reason."""
    return rejected_rows(spark, data_dir).groupBy("Removal_Reason").agg(F.count(F.lit(1)).alias("row_count"))


def retention_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, kept and removed rows, retention percentage and zero amounts kept, in one pass."""
    raw = read_raw(spark, data_dir)
    amount = parse_amount(F.col(preset.AMOUNT))
    valid = is_valid_amount(amount)
    agg = raw.select(amount.alias("a"), valid.alias("ok")).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if("ok").alias("clean_rows"),
        F.count_if(F.col("ok") & (F.col("a") == 0)).alias("zero_amount_rows"),
    )
    return agg.select(
        "raw_rows",
        "clean_rows",
        (F.col("raw_rows") - F.col("clean_rows")).alias("removed_rows"),
        F.try_divide(F.col("clean_rows") * 100.0, F.col("raw_rows")).cast("double").alias("retention_pct"),
        "zero_amount_rows",
    )


def unexpected_flag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flag column, up to ten distinct unrecognised values that cleaning turns into null."""
    return ops.unexpected_flag_values(read_raw(spark, data_dir))


INTEGRITY_CHECKS = ["duplicate_codes", "null_codes", "negative_amounts", "null_amounts", "extreme_amounts"]


def clean_integrity_report(clean: DataFrame) -> DataFrame:
    """Integrity faults of cleaned records; ``passed`` is true only when all five are zero.

    Duplicates count a null code as one value (n null codes add n - 1). The distinct count
    runs as a two-level aggregation (codes first), so no row is copied per distinct count.
    """
    code = F.col(preset.CODE)
    amount = F.col(preset.AMOUNT)
    per_code = clean.groupBy(code.alias("code")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(amount < 0).alias("neg"),
        F.count_if(amount.isNull()).alias("nul"),
        F.count_if(amount >= F.lit(float(preset.AMOUNT_CEILING))).alias("ext"),
    )
    agg = per_code.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        F.count(F.lit(1)).alias("codes"),
        F.coalesce(F.sum(F.when(F.col("code").isNull(), F.col("rows"))), F.lit(0)).alias("null_codes"),
        F.coalesce(F.sum("neg"), F.lit(0)).alias("negative_amounts"),
        F.coalesce(F.sum("nul"), F.lit(0)).alias("null_amounts"),
        F.coalesce(F.sum("ext"), F.lit(0)).alias("extreme_amounts"),
    )
    out = agg.select(
        (F.col("rows") - F.col("codes")).cast("bigint").alias("duplicate_codes"),
        F.col("null_codes").cast("bigint").alias("null_codes"),
        F.col("negative_amounts").cast("bigint").alias("negative_amounts"),
        F.col("null_amounts").cast("bigint").alias("null_amounts"),
        F.col("extreme_amounts").cast("bigint").alias("extreme_amounts"),
    )
    passed = F.lit(True)
    for c in INTEGRITY_CHECKS:
        passed = passed & (F.col(c) == 0)
    return out.withColumn("passed", passed)


class IntegrityError(AssertionError):
    """Cleaned records failed an integrity check."""


def require_passed(report: DataFrame) -> DataFrame:
    """Gate: raise when the report's ``passed`` is false; else return the report."""
    row = report.first()
    if not row["passed"]:
        faults = ", ".join(f"{c} {row[c]}" for c in INTEGRITY_CHECKS if row[c])
        raise IntegrityError(f"integrity checks failed: {faults}")
    return report


def clean_integrity(spark: SparkSession, data_dir: str, gate: bool = False) -> DataFrame:
    """Integrity faults in the cleaned records; with ``gate``, any fault ends the run with an error."""
    report = clean_integrity_report(cleaned(spark, data_dir))
    return require_passed(report) if gate else report


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per input table; a record whose text holds line breaks counts once."""
    names = ["procurement_raw", "procurement_delta", "wh_fact", "wh_unit", "wh_modality", "wh_status"]
    parts = [
        read_parquet_table(spark, data_dir, n).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = [
    "ContractError",
    "raw_ingest",
    "source_contract_check",
    "etl_job",
    "run_etl",
    "rejected_rows",
    "rejection_counts",
    "retention_summary",
    "unexpected_flag_values",
    "clean_integrity",
    "table_row_counts",
]


# Reference SQL (DuckDB) stating what each query above returns.

RAW_INGEST_SQL = RAW_RECORDS_SQL

ETL_JOB_SQL = CLEANED_RECORDS_SQL

REJECTED_ROWS_SQL = with_views(
    """SELECT * EXCLUDE (_a), CASE WHEN _a IS NULL THEN 'Null amount'
                      WHEN _a < 0 THEN 'Negative amount'
                      ELSE 'Extreme amount (>=100B)' END AS Removal_Reason
FROM (SELECT *, {amount} AS _a FROM raw) AS r
WHERE _a IS NULL OR _a < 0 OR _a >= 100000000000""".replace("{amount}", amount_sql()),
    raw=RAW_RECORDS_SQL,
)

REJECTION_COUNTS_SQL = with_views(
    """SELECT CASE WHEN MONTO_ESTIMADO IS NULL THEN 'Null amount'
            WHEN MONTO_ESTIMADO < 0 THEN 'Negative amount'
            ELSE 'Extreme amount (>=100B)' END AS Removal_Reason, count(*) AS row_count
FROM parsed WHERE MONTO_ESTIMADO IS NULL OR MONTO_ESTIMADO < 0 OR MONTO_ESTIMADO >= 100000000000
GROUP BY 1""",
    parsed=PARSED_RECORDS_SQL,
)

RETENTION_SUMMARY_SQL = with_views(
    """SELECT count(*) AS raw_rows,
  count(*) FILTER (WHERE MONTO_ESTIMADO >= 0 AND MONTO_ESTIMADO < 100000000000) AS clean_rows,
  count(*) - count(*) FILTER (WHERE MONTO_ESTIMADO >= 0 AND MONTO_ESTIMADO < 100000000000) AS removed_rows,
  100.0 * count(*) FILTER (WHERE MONTO_ESTIMADO >= 0 AND MONTO_ESTIMADO < 100000000000) / NULLIF(count(*), 0) AS retention_pct,
  count(*) FILTER (WHERE MONTO_ESTIMADO = 0) AS zero_amount_rows
FROM parsed""",
    parsed=PARSED_RECORDS_SQL,
)

UNEXPECTED_FLAG_VALUES_SQL = with_views(
    """SELECT column_name, value, CAST(rank AS INTEGER) AS rank FROM (
  SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value) AS rank
  FROM (SELECT DISTINCT column_name, upper(trim(v, {ws})) AS value
        FROM (UNPIVOT (SELECT DIRIGIDO_MIPYMES, DIRIGIDO_MIPYMES_MUJERES, COMPRA_VERDE, COMPRA_CONJUNTA FROM raw)
              ON DIRIGIDO_MIPYMES, DIRIGIDO_MIPYMES_MUJERES, COMPRA_VERDE, COMPRA_CONJUNTA INTO NAME column_name VALUE v)
        WHERE v IS NOT NULL AND upper(trim(v, {ws})) NOT IN ('SI', 'SÍ', 'NO')) AS d
) AS ranked WHERE rank <= 10""".replace("{ws}", " || ".join(f"chr({ord(c)})" for c in preset.WHITESPACE)),
    raw=RAW_RECORDS_SQL,
)

CLEAN_INTEGRITY_SQL = with_views(
    """SELECT d AS duplicate_codes, n AS null_codes, neg AS negative_amounts, nul AS null_amounts, ext AS extreme_amounts,
  (d = 0 AND n = 0 AND neg = 0 AND nul = 0 AND ext = 0) AS passed
FROM (SELECT count(*) - count(DISTINCT CODIGO_PROCESO) - CASE WHEN count(*) FILTER (WHERE CODIGO_PROCESO IS NULL) > 0 THEN 1 ELSE 0 END AS d,
        count(*) FILTER (WHERE CODIGO_PROCESO IS NULL) AS n,
        count(*) FILTER (WHERE MONTO_ESTIMADO < 0) AS neg,
        count(*) FILTER (WHERE MONTO_ESTIMADO IS NULL) AS nul,
        count(*) FILTER (WHERE MONTO_ESTIMADO >= 100000000000) AS ext
      FROM cleaned) AS a""",
    cleaned=CLEANED_RECORDS_SQL,
)

TABLE_ROW_COUNTS_SQL = """SELECT 'procurement_raw' AS table_name, count(*) AS row_count FROM procurement_raw
UNION ALL SELECT 'procurement_delta', count(*) FROM procurement_delta
UNION ALL SELECT 'wh_fact', count(*) FROM wh_fact
UNION ALL SELECT 'wh_unit', count(*) FROM wh_unit
UNION ALL SELECT 'wh_modality', count(*) FROM wh_modality
UNION ALL SELECT 'wh_status', count(*) FROM wh_status"""

SOURCE_CONTRACT_CHECK_SQL = "SELECT * FROM (VALUES " + ", ".join(f"('{c}', true)" for c in preset.SOURCE_COLUMNS) + ") AS t(column_name, present)"
