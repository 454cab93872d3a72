"""The scheduled refresh: extraction days merged into the current state of processes, with a run log.

Each day of the delta extract is one load. Several loads are worked out together, as if merged one
after another, and one commit makes the new state and their log rows current. A run that is stopped
leaves the last commit, and the next run goes on with the days that the log lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import preset
from ..functions.parsing import is_valid_amount
from ..operators.cleaning import parse_records
from ..operators.keys import materialize
from ..session import fresh_path
from ..sources.tables import read_raw_delta
from ..sources.versions import Versions
from .delta import STATE_COLUMNS, cleaned_main, latest_rows
from .warehouse import new_version

STATE, RUN_LOG = "processes", "run_log"
LOG_COLUMNS = "load_date date, received bigint, rejected bigint, skipped bigint, inserted bigint, updated bigint, unchanged bigint, state_rows bigint"


def start_state(tables: Versions, processes: DataFrame) -> None:
    """Save the state that the first load will find, one row per process, and an empty run log."""
    _save(tables, processes.select(*STATE_COLUMNS), tables.spark.createDataFrame([], LOG_COLUMNS), tables.last_commit())


def _save(tables: Versions, state: DataFrame, log: DataFrame, base: int) -> None:
    version = new_version()
    for name, rows in ((STATE, state), (RUN_LOG, log)):
        rows.write.parquet(f"{tables.folder(version)}/{name}")
    tables.commit(version, [STATE, RUN_LOG], base)


def saved(tables: Versions, name: str) -> DataFrame:
    return tables.spark.read.parquet(tables.current(name))


def run_loads(state: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The state after loading ``rows`` day by day, and a log row for each day.

    ``rows`` are parsed delta records with their ``load_date``. A process's rows are reduced to one per
    day first; running maxima over these tell its state before and after each load.
    """
    valid, coded = is_valid_amount(F.col(preset.AMOUNT)), F.coalesce(F.col(preset.CODE) != "", F.lit(False))
    record = F.struct(F.col(preset.EXTRACTED_AT).alias("stamp"), F.struct(*preset.PROCESSED_COLUMNS).alias("values"))
    daily = rows.where(valid & coded).groupBy(F.col(preset.CODE).alias("code"), "load_date").agg(F.max(record).alias("record"))
    before = state.select(F.col(preset.CODE).alias("code"), F.lit(None).cast("date").alias("load_date"), record.alias("record"))
    steps = materialize(before.unionByName(daily))

    process = Window.partitionBy("code").orderBy("load_date")
    old, new = (F.max("record").over(process.rowsBetween(Window.unboundedPreceding, end)) for end in (-1, 0))
    loads = steps.select("load_date", old.alias("old"), new.alias("new")).where("load_date is not null")
    same = F.col("old.values").eqNullSafe(F.col("new.values"))
    kinds = {"inserted": F.col("old").isNull(), "updated": F.col("old").isNotNull() & ~same, "unchanged": F.col("old").isNotNull() & same}
    changes = loads.groupBy("load_date").agg(*[F.count_if(is_kind).alias(kind) for kind, is_kind in kinds.items()])
    received = rows.groupBy("load_date").agg(F.count(F.lit(1)).alias("received"), F.count_if(~valid).alias("rejected"), F.count_if(valid & ~coded).alias("skipped"))
    log = received.join(changes, "load_date", "left").fillna(0, list(kinds))
    # One row per day, so a window over all of them is small.
    total = F.lit(state.count()) + F.sum("inserted").over(Window.orderBy("load_date"))
    log = log.select("load_date", "received", "rejected", "skipped", *kinds, total.alias("state_rows"))

    latest = steps.groupBy("code").agg(F.max("record").alias("record"))
    columns = [F.col("record.stamp" if c == preset.EXTRACTED_AT else f"record.values.{c}").alias(c) for c in STATE_COLUMNS]
    return latest.select(*columns), log


def refresh(tables: Versions, delta: DataFrame, loads_per_commit: int = 100) -> int:
    """Load every day of the parsed delta extract that the run log lacks; returns how many there were."""
    dated = materialize(delta.withColumn("load_date", F.to_date(preset.EXTRACTED_AT)))
    loaded = 0
    while True:
        base, log = tables.last_commit(), saved(tables, RUN_LOG)
        missing = dated.select("load_date").distinct().join(log, "load_date", "left_anti").orderBy("load_date")
        days = [r[0] for r in missing.limit(loads_per_commit).collect()]
        if not days:
            return loaded
        state, new_log = run_loads(saved(tables, STATE), dated.where(F.col("load_date").isin(days)))
        _save(tables, state, log.unionByName(new_log), base)
        loaded += len(days)


def scheduled_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run log after merging every extraction day into the main extract's processes."""
    tables = Versions(spark, fresh_path(spark, "scheduled_refresh"))
    start_state(tables, latest_rows(cleaned_main(spark, data_dir)))
    refresh(tables, parse_records(read_raw_delta(spark, data_dir), [preset.EXTRACTED_AT]))
    return saved(tables, RUN_LOG)
