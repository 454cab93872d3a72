"""Processes per current status, kept up to date while the change log arrives as a stream.

For each process Spark's state store keeps the entry with the greatest number, so neither the order
of arrival nor a repeated entry matters, and a withdrawal outlasts older entries that come later.
After each batch the board, a row per status, is written to a new folder and then made current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import preset
from ..functions.parsing import is_valid_amount, to_cents
from ..operators.cleaning import parse_records
from ..plans.change_log import CHANGE_ID, CHANGE_TYPE, WITHDRAWN
from ..plans.statuses import CHANGED_AT
from ..session import fresh_path
from ..sources.tables import null_tokens
from ..sources.versions import Versions
from .delta_stream import publish, published, stream_source

LOG_SCHEMA = ", ".join([f"{CHANGE_ID} bigint", f"{CHANGE_TYPE} string", f"{CHANGED_AT} timestamp_ntz", *[f"{c} string" for c in preset.SOURCE_COLUMNS]])


def deciding_entries(log: DataFrame) -> DataFrame:
    """Per process, the last of its entries that count: withdrawals, and records with a valid amount."""
    keep = [CHANGE_ID, CHANGE_TYPE, CHANGED_AT]
    parsed = parse_records(log.select(*[null_tokens(F.col(c)).alias(c) for c in preset.SOURCE_COLUMNS], *keep), keep)
    gone, amount = F.coalesce(F.col(CHANGE_TYPE) == WITHDRAWN, F.lit(False)), F.col(preset.AMOUNT)
    base = F.when(F.col(preset.CURRENCY) == preset.BASE_CURRENCY, to_cents(F.when(is_valid_amount(amount), amount)))
    entry = F.struct(CHANGE_ID, gone.alias("gone"), preset.STATUS, base.alias("amount"), CHANGED_AT)
    return parsed.where((F.col(preset.CODE) != "") & (gone | is_valid_amount(amount))).groupBy(preset.CODE).agg(F.max(entry).alias("entry"))


def board(entries: DataFrame) -> DataFrame:
    """Per status: processes now in it, their base-currency total, and the latest change."""
    total = F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)")
    present = entries.select("entry.*").where("not gone").groupBy(preset.STATUS)
    return present.agg(F.count(F.lit(1)).alias("process_count"), total.alias("dop_total"), F.max(CHANGED_AT).alias("last_change"))


def run_board(spark: SparkSession, source: str, boards: Versions, checkpoint: str, files_per_batch: int = 1000) -> None:
    """Bring the board up to date with all files that have arrived; a later run goes on from there."""
    log = spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(stream_source(spark, source))
    writer = deciding_entries(log).writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    writer.foreachBatch(lambda batch, _: publish(boards, board(batch))).trigger(availableNow=True).start().awaitTermination()


def live_status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """The board once the whole change log has arrived."""
    base = fresh_path(spark, "status_board")
    boards = Versions(spark, f"{base}/boards")
    run_board(spark, f"{data_dir.rstrip('/')}/procurement_changes.parquet", boards, f"{base}/_checkpoint")
    return published(boards)
