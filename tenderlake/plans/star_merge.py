"""Merging a delta extract into a saved star, whose keys and fact IDs stay as they are.

Only processes of the delta change: the fact rows with their codes give way to one row each. New
dimension members get keys above all that a dimension or the fact has ever used. The merged star is
written as a new version and made current by one commit, so a stop leaves the whole old star, and
a load that committed meanwhile is not undone.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import preset
from ..operators import star as st
from ..operators.cleaning import to_staging
from ..operators.keys import materialize, number_rows
from ..sources.contracts import ReconciliationError
from . import warehouse as wh
from .delta import cleaned_delta, latest_rows
from .warehouse_reports import dim, fact

log = logging.getLogger(__name__)


@dataclass
class SavedStar:
    """A star as it was saved, with whatever repeats and gaps it has."""

    units: DataFrame
    modalities: DataFrame
    statuses: DataFrame
    fact: DataFrame


@dataclass
class MergeCounts:
    delta_rows: int  # one per process code
    left_out: int  # of these, rows without a unit
    replaced: int  # fact rows that gave way
    fact_rows: int


def saved_star(warehouse: wh.Warehouse) -> SavedStar:
    return SavedStar(*(warehouse.read(t) for t in (preset.UNIT_TABLE, preset.MODALITY_TABLE, preset.STATUS_TABLE, preset.FACT_TABLE)))


def extended(saved: DataFrame, found: DataFrame, key: str, used: int | None) -> tuple[DataFrame, DataFrame]:
    """A dimension with the members it lacked, and one key for each of its members.

    ``found`` has the members of the delta. ``used`` is the greatest key of the fact.
    """
    natural = [c for c in found.columns if c != key and c != "Unit_Name"]
    greatest = max(saved.agg(F.max(key)).first()[0] or 0, used or 0)
    new = found.drop(key).join(saved.select(*natural), natural, "left_anti")
    members = materialize(saved.select(*found.columns).unionByName(number_rows(new, natural, key, start=greatest + 1, key_type="int").select(*found.columns)))
    return members, members.groupBy(*natural).agg(F.min(key).alias(key))


def merge_rows(saved: SavedStar, rows: DataFrame) -> tuple[SavedStar, int]:
    """The star after ``rows`` (staging types, one per process code, each with a unit) replace the
    fact rows of their processes; and how many fact rows gave way.

    A row keeps the least fact ID that it replaces; others get new ones.
    """
    used = saved.fact.agg(*map(F.max, ("Unit_Key", "Modality_Key", "Status_Key", "Fact_ID"))).first()
    found = st.dimensions(rows)
    units, unit_keys = extended(saved.units, found.units, "Unit_Key", used[0])
    modalities, modality_keys = extended(saved.modalities, found.modalities, "Modality_Key", used[1])
    statuses, status_keys = extended(saved.statuses, found.statuses, "Status_Key", used[2])

    codes = rows.select(F.col(preset.CODE).alias("Process_Code"))
    replaced = saved.fact.join(codes, "Process_Code", "left_semi").groupBy("Process_Code").agg(F.min("Fact_ID").alias("_least"), F.count(F.lit(1)).alias("_rows"))
    replaced = materialize(replaced)
    new_id = F.lit((used[3] or 0) + 1) + F.monotonically_increasing_id()
    changed = st.fact_rows(rows, st.Dimensions(unit_keys, modality_keys, status_keys)).join(replaced, "Process_Code", "left")
    changed = changed.withColumn("Fact_ID", F.coalesce("_least", new_id)).select(*st.FACT_COLUMNS)
    kept = saved.fact.join(codes, "Process_Code", "left_anti").select(*st.FACT_COLUMNS)
    return SavedStar(units, modalities, statuses, kept.unionByName(changed)), replaced.agg(F.sum("_rows")).first()[0] or 0


def merge_delta(warehouse: wh.Warehouse, delta: DataFrame, start: SavedStar | None = None) -> MergeCounts:
    """Merge cleaned delta records into the warehouse's star, or into ``start`` if it has none yet.

    Of rows with one process code, the latest counts. Rows without a unit change nothing; they
    stand in the table ``Rows_Left_Out``. Applying a delta again changes nothing.
    """
    base, version = warehouse.last_commit(), wh.new_version()
    saved = start or saved_star(warehouse)
    latest = materialize(to_staging(latest_rows(delta)))
    mapped = F.col(preset.UNIT_CODE).isNotNull()
    left_out = wh.write_version(warehouse, preset.LEFT_OUT_TABLE, latest.where(~mapped).withColumn("causes", F.array(F.lit(st.CAUSES[0]))), version).count()
    merged, replaced = merge_rows(saved, latest.where(mapped))
    tables = {preset.UNIT_TABLE: merged.units, preset.MODALITY_TABLE: merged.modalities, preset.STATUS_TABLE: merged.statuses, preset.FACT_TABLE: merged.fact}
    written = [wh.write_version(warehouse, name, rows, version) for name, rows in tables.items()]
    counts = MergeCounts(latest.count(), left_out, replaced, written[-1].count())
    before = saved.fact.count()
    if counts.fact_rows != before - replaced + counts.delta_rows - left_out:
        raise ReconciliationError(f"merging {counts} into {before} fact rows doesn't add up")
    warehouse.commit(version, wh.STAR_TABLES, base)
    wh.follow(warehouse)
    log.info("merged the delta: %s", counts)
    return counts


def fact_with_names(star: SavedStar) -> DataFrame:
    """Every fact row with its dimension values; null where a key is null or has no member."""
    joined = star.fact.join(star.units, "Unit_Key", "left").join(star.modalities, "Modality_Key", "left").join(star.statuses, "Status_Key", "left")
    names = {"Unit_Key": ["Unit_Code"], "Modality_Key": ["Modality_Name", "Exception_Type"], "Status_Key": ["Status_Name"]}
    return joined.select(*[name for c in st.FACT_COLUMNS for name in names.get(c, [c])])


def incremental_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved star after merging the delta extract into it, as fact rows with names."""
    warehouse = wh.new_warehouse(spark)
    start = SavedStar(*(dim(spark, data_dir, t) for t in ("wh_unit", "wh_modality", "wh_status")), fact(spark, data_dir))
    merge_delta(warehouse, cleaned_delta(spark, data_dir), start)
    return fact_with_names(saved_star(warehouse))
