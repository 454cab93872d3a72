"""How long processes stay in each status, from the portal's change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import preset
from ..functions.parsing import strip_text
from ..operators.keys import materialize
from ..operators.quantiles import exact_quantiles
from ..operators.runs import run_starts
from ..sources.tables import null_tokens, read_parquet_table
from .change_log import CHANGE_ID, CHANGE_TYPE, WITHDRAWN

CHANGED_AT = "CHANGED_AT"


def stays(log: DataFrame) -> DataFrame:
    """Every stay of a process in a status, from raw log entries: code, status and ``hours``.

    A stay goes on while entries repeat its status, and ends with the next other entry; ``hours`` is null
    while there is none. A withdrawal ends a stay and begins none. Copies of an entry count once, and
    entries without a code are left out.
    """
    code, status = (strip_text(null_tokens(F.col(c).cast("string"))) for c in (preset.CODE, preset.STATUS))
    gone = F.coalesce(F.col(CHANGE_TYPE) == WITHDRAWN, F.lit(False))
    state = F.struct(gone.alias("gone"), F.when(~gone, status).alias("status")).alias("state")
    entries = log.select(code.alias("code"), CHANGED_AT, CHANGE_ID, state).where("code <> ''").dropDuplicates([CHANGE_ID])
    runs = run_starts(entries, "code", CHANGED_AT, CHANGE_ID, "state").where("not state.gone")
    seconds = F.expr(f"cast(cast(until - {CHANGED_AT} as interval second) as decimal(18,6))").cast("double")
    return runs.select(F.col("code").alias(preset.CODE), F.col("state.status").alias(preset.STATUS), (seconds / 3600).alias("hours"))


def status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per status: processes that had it, stays that ended or go on, and how long the ended ones took."""
    found = materialize(stays(read_parquet_table(spark, data_dir, "procurement_changes")))
    by_process = found.groupBy(preset.STATUS, preset.CODE).agg(F.count("hours").alias("closed"), F.count_if(F.col("hours").isNull()).alias("open"))
    counts = by_process.groupBy(preset.STATUS).agg(F.count(F.lit(1)).alias("process_count"), F.sum("closed").alias("closed_stays"), F.sum("open").alias("open_stays"))
    lengths = exact_quantiles(found, [preset.STATUS], "hours", [0.5, 0.9], ["median_hours", "p90_hours"]).withColumnRenamed(preset.STATUS, "_status")
    return counts.join(lengths, F.col(preset.STATUS).eqNullSafe(F.col("_status")), "left").drop("_status")
