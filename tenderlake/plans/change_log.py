"""The state of processes kept up to date from the portal's change log.

The state lies in buckets by process code. A log is reduced to each process's last entry, and only the
buckets that hold such processes are read and written again. One commit makes them current together.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import preset
from ..functions.parsing import is_valid_amount
from ..operators.cleaning import parse_records
from ..operators.keys import materialize
from ..session import fresh_path
from ..sources.tables import null_tokens, read_parquet_table
from ..sources.versions import Versions
from .delta import cleaned_main, latest_rows

CHANGE_ID, CHANGE_TYPE, WITHDRAWN = "CHANGE_ID", "CHANGE_TYPE", "RETIRO"
LEFT_OUT = "entries_left_out"
RECORD = [*preset.PROCESSED_COLUMNS, CHANGE_ID]


@dataclass
class ProcessState(Versions):
    """One row per process, with the number of the log entry that decided it."""

    buckets: int = 64

    def _names(self) -> list[str]:
        return [f"processes/bucket={b}" for b in range(self.buckets)]

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """The whole state, or some of its buckets. A bucket without processes has no folder."""
        names = self._names() if buckets is None else [self._names()[b] for b in buckets]
        paths = [path for path in self.contents(names).values() if self.exists(path)]
        schema = cleaned_schema()
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def bucket(self, code) -> F.Column:
        return F.pmod(F.xxhash64(code), F.lit(self.buckets)).cast("int")

    def replace(self, rows: DataFrame, buckets: list[int], left_out: DataFrame | None = None) -> None:
        """Give the listed buckets new contents; all others keep their files."""
        base, version = self.last_commit(), f"v-{uuid.uuid4().hex[:12]}"
        placed = rows.select(*RECORD, self.bucket(preset.CODE).alias("bucket")).repartition("bucket")
        placed.sortWithinPartitions("bucket", preset.CODE).write.partitionBy("bucket").parquet(f"{self.folder(version)}/processes")
        names = [self._names()[b] for b in buckets]
        if left_out is not None:
            left_out.write.parquet(f"{self.folder(version)}/{LEFT_OUT}")
            names.append(LEFT_OUT)
        self.commit(version, names, base)

    def merge(self, log: DataFrame) -> list[int]:
        """Bring the state up to date from parsed log entries; returns the buckets that were written.

        Of a process's entries the one with the greatest number decides: a withdrawal removes it,
        any other replaces its row. Entries without a code, and records with an invalid amount, are
        left out and kept in a table beside the state. Merging a log again changes nothing.
        """
        code, withdrawn = F.col(preset.CODE), F.coalesce(F.col(CHANGE_TYPE) == WITHDRAWN, F.lit(False))
        usable = code.isNotNull() & (code != "") & (withdrawn | F.coalesce(is_valid_amount(F.col(preset.AMOUNT)), F.lit(False)))
        entries = log.withColumns({"_usable": F.coalesce(usable, F.lit(False)), "_withdrawn": withdrawn})
        last = entries.where("_usable").groupBy(code.alias("_code")).agg(F.max(F.struct(CHANGE_ID, "_withdrawn", *preset.PROCESSED_COLUMNS)).alias("_r"))
        last = materialize(last.select("_r.*"))
        touched = sorted(r[0] for r in last.select(self.bucket(preset.CODE)).distinct().collect())
        before = self.read(touched).withColumn("_withdrawn", F.lit(False))
        both = before.unionByName(last).groupBy(code.alias("_code")).agg(F.max(F.struct(CHANGE_ID, "_withdrawn", *preset.PROCESSED_COLUMNS)).alias("_r"))
        self.replace(both.select("_r.*").where("not _withdrawn"), touched, entries.where("not _usable").drop("_usable", "_withdrawn"))
        return touched


def cleaned_schema():
    """Types of a state's columns."""
    from pyspark.sql import types as T

    from .cleaning import staging_schema_for_cleaned

    return T.StructType([*staging_schema_for_cleaned().fields, T.StructField(CHANGE_ID, T.LongType())])


def read_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log, each record parsed as cleaning parses it; copies of an entry count once."""
    log = read_parquet_table(spark, data_dir, "procurement_changes")
    keep = [CHANGE_ID, CHANGE_TYPE]
    return parse_records(log.select(*[null_tokens(F.col(c).cast("string")).alias(c) for c in preset.SOURCE_COLUMNS], *keep), keep)


def change_log_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main extract's processes, brought up to date from the change log."""
    state = ProcessState(spark, fresh_path(spark, "process_state"))
    first = latest_rows(cleaned_main(spark, data_dir)).withColumn(CHANGE_ID, F.lit(None).cast("bigint"))
    state.replace(first, list(range(state.buckets)))
    state.merge(read_change_log(spark, data_dir))
    return state.read()
