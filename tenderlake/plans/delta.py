"""The delta extract: merging it into the current state of processes, and what it changed.

The current state keeps one row per process code: the row with the latest extraction stamp
(a row of the main extract has none, which counts as earliest); among rows with equal
stamps that differ, the greatest comparing columns left to right. That choice is a
``max`` over a struct, so it runs as a partially aggregated grouping on the code: a code
on a third of all rows is reduced in every task before the shuffle, and merging the same
delta twice changes nothing because ``max`` is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import preset
from ..operators.cleaning import clean_records
from ..session import fresh_path
from ..sources.tables import read_raw, read_raw_delta
from .reference_sql import CLEANED_DELTA_SQL, CLEANED_RECORDS_SQL, with_views

STATE_COLUMNS = preset.PROCESSED_COLUMNS + [preset.EXTRACTED_AT]


def _keyed(df: DataFrame) -> DataFrame:
    """Rows with a usable process code (not null, not '')."""
    code = F.col(preset.CODE)
    return df.where(code.isNotNull() & (code != ""))


def _ranked(df: DataFrame) -> DataFrame:
    """Rows with their ordering struct: the stamp first, then every column in output order."""
    return df.select(F.col(preset.CODE).alias("_code"), F.struct(F.col(preset.EXTRACTED_AT).alias("_stamp"), *STATE_COLUMNS).alias("_r"))


def _unpack(col: str = "_r") -> list:
    """The state columns out of the struct; the code comes from the grouping column, so the
    result keeps the grouping's hash partitioning on it."""
    return [F.col("_code").alias(c) if c == preset.CODE else F.col(f"{col}.{c}").alias(c) for c in STATE_COLUMNS]


def cleaned_main(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned main extract with a null extraction stamp."""
    return clean_records(read_raw(spark, data_dir)).select(
        *preset.PROCESSED_COLUMNS, F.lit(None).cast("timestamp_ntz").alias(preset.EXTRACTED_AT)
    )


def cleaned_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned delta extract with its extraction stamp; rows with invalid amounts drop out."""
    return clean_records(read_raw_delta(spark, data_dir), keep=[preset.EXTRACTED_AT]).select(*STATE_COLUMNS)


def latest_rows(rows: DataFrame) -> DataFrame:
    """One row per process code: the latest."""
    return _ranked(_keyed(rows)).groupBy("_code").agg(F.max("_r").alias("_r")).select(*_unpack())


def merge_state(state: DataFrame, delta: DataFrame) -> DataFrame:
    """The current state after applying ``delta``: one row per process code, latest wins."""
    return latest_rows(state.select(*STATE_COLUMNS).unionByName(delta.select(*STATE_COLUMNS)))


def write_state(state: DataFrame, path: str) -> DataFrame:
    """Write the state keyed by process code and read it back.

    The merge already hash-partitions rows by code, so the files are written straight from
    it, each sorted by code; no further shuffle is needed.
    """
    state.sortWithinPartitions(preset.CODE).write.mode("errorifexists").parquet(path)
    return state.sparkSession.read.parquet(path)


def incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged current-state table of the main and delta extracts, written and read back."""
    state = merge_state(cleaned_main(spark, data_dir), cleaned_delta(spark, data_dir))
    return write_state(state, fresh_path(spark, "current_state"))


def old_and_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code, its state from the main extract alone and after the delta, in one grouping."""
    rows = _keyed(cleaned_main(spark, data_dir).unionByName(cleaned_delta(spark, data_dir)))
    ranked = _ranked(rows)
    is_main = F.col("_r._stamp").isNull()
    return ranked.groupBy("_code").agg(F.max(F.when(is_main, F.col("_r"))).alias("_old"), F.max("_r").alias("_new"))


def process_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes in both extracts whose delta row changed the status or the amount."""
    st, am = preset.STATUS, preset.AMOUNT
    both = old_and_new(spark, data_dir).where(F.col("_old").isNotNull() & F.col("_new._stamp").isNotNull())
    changed = ~F.col(f"_old.{st}").eqNullSafe(F.col(f"_new.{st}")) | ~F.col(f"_old.{am}").eqNullSafe(F.col(f"_new.{am}"))
    return both.where(changed).select(
        F.col("_code").alias(preset.CODE),
        F.col(f"_old.{st}").alias("old_status"),
        F.col(f"_new.{st}").alias("new_status"),
        F.col(f"_old.{am}").alias("old_amount"),
        F.col(f"_new.{am}").alias("new_amount"),
        F.col(f"_new.{preset.EXTRACTED_AT}").alias(preset.EXTRACTED_AT),
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changed processes per (old status, new status) pair, nulls as values."""
    changes = process_changes(spark, data_dir)
    return (
        changes.where(~F.col("old_status").eqNullSafe(F.col("new_status")))
        .groupBy("old_status", "new_status")
        .agg(F.count(F.lit(1)).alias("process_count"))
    )


def late_delta_rows(spark: SparkSession, data_dir: str, lateness_days: int = 30) -> DataFrame:
    """Per extraction date: rows, rows published more than ``lateness_days`` before, undated rows."""
    d = cleaned_delta(spark, data_dir)
    day = F.to_date(F.col(preset.EXTRACTED_AT))
    lateness = F.datediff(day, F.col(preset.PUBLISHED))
    return (
        d.select(day.alias("extract_date"), lateness.alias("lateness"))
        .groupBy("extract_date")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("lateness") > lateness_days).alias("late_rows"),
            F.count_if(F.col("lateness").isNull()).alias("undated_rows"),
            F.max("lateness").cast("int").alias("max_lateness"),
        )
    )


# Reference SQL (DuckDB) stating what the queries above return.
_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in [preset.EXTRACTED_AT] + preset.PROCESSED_COLUMNS)
_STATE_COLS = ", ".join(STATE_COLUMNS)
_ROWS = f"""SELECT {_STATE_COLS} FROM (SELECT *, CAST(NULL AS TIMESTAMP) AS {preset.EXTRACTED_AT} FROM main_clean)
UNION ALL SELECT {_STATE_COLS} FROM delta_clean"""

INCREMENTAL_UPSERT_SQL = with_views(
    f"""SELECT {_STATE_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY CODIGO_PROCESO ORDER BY {_ORDER}) AS _rn
  FROM all_rows WHERE CODIGO_PROCESO IS NOT NULL AND CODIGO_PROCESO <> '') AS r WHERE _rn = 1""",
    main_clean=CLEANED_RECORDS_SQL,
    delta_clean=CLEANED_DELTA_SQL,
    all_rows=_ROWS,
)

_LATEST = "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY CODIGO_PROCESO ORDER BY {order}) AS _rn FROM all_rows WHERE {where}) AS r WHERE _rn = 1"
_STATES = dict(
    main_clean=CLEANED_RECORDS_SQL,
    delta_clean=CLEANED_DELTA_SQL,
    all_rows=_ROWS,
    new_state=_LATEST.format(order=_ORDER, where="CODIGO_PROCESO IS NOT NULL AND CODIGO_PROCESO <> ''"),
    old_state=_LATEST.format(order=_ORDER, where="EXTRACTED_AT IS NULL AND CODIGO_PROCESO IS NOT NULL AND CODIGO_PROCESO <> ''"),
)
_CHANGES = """SELECT n.CODIGO_PROCESO, o.ESTADO_PROCESO AS old_status, n.ESTADO_PROCESO AS new_status,
  o.MONTO_ESTIMADO AS old_amount, n.MONTO_ESTIMADO AS new_amount, n.EXTRACTED_AT
FROM new_state n JOIN old_state o USING (CODIGO_PROCESO)
WHERE n.EXTRACTED_AT IS NOT NULL
  AND (o.ESTADO_PROCESO IS DISTINCT FROM n.ESTADO_PROCESO OR o.MONTO_ESTIMADO IS DISTINCT FROM n.MONTO_ESTIMADO)"""

PROCESS_CHANGES_SQL = with_views(_CHANGES, **_STATES)

STATUS_TRANSITIONS_SQL = with_views(
    """SELECT old_status, new_status, count(*) AS process_count FROM changes
WHERE old_status IS DISTINCT FROM new_status GROUP BY old_status, new_status""",
    **_STATES,
    changes=_CHANGES,
)

LATE_DELTA_ROWS_SQL = with_views(
    """SELECT extract_date, count(*) AS row_count, count(*) FILTER (WHERE lateness > 30) AS late_rows,
  count(*) FILTER (WHERE lateness IS NULL) AS undated_rows, CAST(max(lateness) AS INTEGER) AS max_lateness
FROM (SELECT CAST(EXTRACTED_AT AS DATE) AS extract_date,
        date_diff('day', FECHA_PUBLICACION, CAST(EXTRACTED_AT AS DATE)) AS lateness FROM delta_clean) AS d
GROUP BY extract_date""",
    delta_clean=CLEANED_DELTA_SQL,
)
