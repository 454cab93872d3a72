"""The delta extract as a stream: cleaning into restart-safe sinks, and per-day KPIs.

Files of the delta extract are read with Structured Streaming. Progress (which files each
micro-batch covered) lives in the query's checkpoint folder, so a stopped query resumes
where it left off. Each micro-batch is written to a folder named by its batch id with
overwrite, so a batch replayed after a failure replaces its own earlier output instead of
adding to it: no row is lost or repeated.

The per-day KPIs are a streaming aggregation whose state Spark keeps in the checkpoint; the
complete result (one row per extraction day, so small) is written to a new folder after each batch
and then made current, so readers always find a whole one.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import preset
from ..functions.parsing import to_cents
from ..operators.cleaning import clean_records, rejected_rows
from ..plans.reference_sql import CLEANED_DELTA_SQL
from ..session import fresh_path
from ..sources.tables import null_tokens
from ..sources.versions import Versions

# The delta extract's schema: the 18 source columns as text, then the extraction stamp.
DELTA_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in preset.SOURCE_COLUMNS]
    + [T.StructField(preset.EXTRACTED_AT, T.TimestampNTZType(), True)]
)


def stream_source(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder or glob as is, a single file as a glob
    that matches only that file (new extract files then arrive as siblings matching it)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        head, _, name = path.rstrip("/").rpartition("/")
        return f"{head}/[{name[0]}]{name[1:]}"
    return path


def read_delta_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The delta extract's Parquet files as a stream of raw records (tokens nulled)."""
    source = stream_source(spark, source)
    reader = spark.readStream.schema(DELTA_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)
    return stream.select(*[null_tokens(F.col(c)).alias(c) for c in preset.SOURCE_COLUMNS], F.col(preset.EXTRACTED_AT))


@dataclass
class StreamPaths:
    """Where a stream keeps its progress and its outputs."""

    checkpoint: str
    cleaned: str
    rejected: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "StreamPaths":
        base = fresh_path(spark, name)
        return cls(f"{base}/_checkpoint", f"{base}/cleaned", f"{base}/rejected")


def _write_batch(paths: StreamPaths):
    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"batch={batch_id:012d}"
        batch.persist()
        clean_records(batch, keep=[preset.EXTRACTED_AT]).write.mode("overwrite").parquet(f"{paths.cleaned}/{folder}")
        rejected_rows(batch).write.mode("overwrite").parquet(f"{paths.rejected}/{folder}")
        batch.unpersist()

    return write


def run_clean_stream(spark: SparkSession, source: str, paths: StreamPaths, files_per_batch: int | None = None):
    """Clean every file that has arrived, then stop; rerunning continues from the checkpoint."""
    query = (
        read_delta_stream(spark, source, files_per_batch)
        .writeStream.foreachBatch(_write_batch(paths))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


CLEANED_COLUMNS = preset.PROCESSED_COLUMNS + [preset.EXTRACTED_AT]


def read_sink(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The rows a sink holds, without the batch folder column."""
    return spark.read.parquet(path).select(*columns)


def delta_stream_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the delta extract as a stream into a restart-safe sink; the cleaned rows."""
    paths = StreamPaths.fresh(spark, "delta_stream")
    run_clean_stream(spark, f"{data_dir.rstrip('/')}/procurement_delta.parquet", paths)
    return read_sink(spark, paths.cleaned, CLEANED_COLUMNS)


def daily_kpis(stream: DataFrame) -> DataFrame:
    """Per extraction day: rows, base-currency rows and their exact total in cents."""
    cleaned = clean_records(stream, keep=[preset.EXTRACTED_AT])
    base = F.col(preset.CURRENCY) == preset.BASE_CURRENCY
    return cleaned.groupBy(F.to_date(F.col(preset.EXTRACTED_AT)).alias("extract_date")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(base).alias("dop_rows"),
        F.sum(F.when(base, to_cents(F.col(preset.AMOUNT)))).cast("decimal(38,2)").alias("dop_total"),
    )


RESULTS = "results"


def publish(results: Versions, rows: DataFrame) -> None:
    """Replace a stream's results; a stop before the end leaves the earlier ones."""
    base, version = results.last_commit(), f"v-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(f"{results.folder(version)}/{RESULTS}")
    results.commit(version, [RESULTS], base)


def published(results: Versions) -> DataFrame:
    """A stream's latest whole results."""
    return results.spark.read.parquet(results.current(RESULTS))


def run_kpi_stream(spark: SparkSession, source: str, results: Versions, checkpoint: str, files_per_batch: int | None = None):
    """Update the per-day results after each batch; state survives restarts."""

    def write(batch: DataFrame, batch_id: int) -> None:
        publish(results, batch)

    query = (
        daily_kpis(read_delta_stream(spark, source, files_per_batch))
        .writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def delta_stream_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-extraction-day base-currency counts and totals, maintained by a streaming query."""
    base = fresh_path(spark, "delta_kpis")
    results = Versions(spark, f"{base}/results")
    run_kpi_stream(spark, f"{data_dir.rstrip('/')}/procurement_delta.parquet", results, f"{base}/_checkpoint")
    return published(results)


# Reference SQL (DuckDB) stating what the streams' final results are.
DELTA_STREAM_CLEAN_SQL = "SELECT " + ", ".join(CLEANED_COLUMNS) + f" FROM ({CLEANED_DELTA_SQL}) AS d"

DELTA_STREAM_DAILY_KPIS_SQL = f"""SELECT CAST(EXTRACTED_AT AS DATE) AS extract_date, count(*) AS row_count,
  count(*) FILTER (WHERE MONEDA = 'DOP') AS dop_rows,
  CAST(sum(CAST(round(MONTO_ESTIMADO, 2) AS DECIMAL(18,2))) FILTER (WHERE MONEDA = 'DOP') AS DECIMAL(38,2)) AS dop_total
FROM ({CLEANED_DELTA_SQL}) AS d GROUP BY 1"""
