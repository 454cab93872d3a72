"""Repairing a saved star: only fact rows that differ from the current extract are exchanged.

The fact lies in parts by process code. Saved and current rows are counted by content, with dimension
values in place of keys. Where the counts differ, saved rows go or current ones are added, and only the
parts that hold such rows are written again. One commit makes them current with the dimensions.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import preset
from ..operators import star as st
from ..operators.cleaning import clean_records, to_staging
from ..operators.keys import materialize
from ..session import fresh_path
from ..sources.tables import read_raw
from ..sources.versions import Versions
from .star_merge import SavedStar, extended, fact_with_names
from .warehouse_reports import dim, fact

DIMENSIONS = [preset.UNIT_TABLE, preset.MODALITY_TABLE, preset.STATUS_TABLE]
_KEYS = ["Unit_Key", "Modality_Key", "Status_Key"]


def _named(staging: DataFrame) -> DataFrame:
    """The fact rows that staging gives, with dimension values instead of keys, and without an ID."""
    names = {
        "Unit_Code": F.col(preset.UNIT_CODE),
        "Modality_Name": st.modality_name(F.col(preset.MODALITY)),
        "Exception_Type": st.exception_type(F.col(preset.EXCEPTION_TYPE)),
        "Status_Name": st.status_name(F.col(preset.STATUS)),
    }
    facts = {
        "Process_Code": preset.CODE,
        "Publication_Date": preset.PUBLISHED,
        "Currency": preset.CURRENCY,
        "Estimated_Amount": preset.AMOUNT,
        **preset.FACT_FLAGS,
        "Process_Object": preset.OBJECT,
        "Year": "YEAR",
        "Month": "MONTH",
        "Quarter": "QUARTER",
    }
    usable = staging.where(F.col(preset.UNIT_CODE).isNotNull() & F.col(preset.CODE).isNotNull())
    return usable.select(*[c.alias(n) for n, c in names.items()], *[F.col(c).alias(n) for n, c in facts.items()])


@dataclass
class PartedStar(Versions):
    """A star whose fact is kept in parts, each of which can be replaced by itself."""

    parts: int = 64

    def part_names(self) -> list[str]:
        return [f"{preset.FACT_TABLE}/part={p}" for p in range(self.parts)]

    def part(self, code: Column) -> Column:
        return F.pmod(F.xxhash64(code), F.lit(self.parts)).cast("int")

    def read(self, parts: list[int] | None = None) -> SavedStar:
        """The dimensions with the whole fact, or with some of its parts."""
        names = self.part_names() if parts is None else [self.part_names()[p] for p in parts]
        units, modalities, statuses = (self.spark.read.parquet(self.current(d)) for d in DIMENSIONS)
        paths = [path for path in self.contents(names).values() if self.exists(path)]
        schema = self.spark.read.parquet(self.current("layout")).schema
        rows = self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
        return SavedStar(units, modalities, statuses, rows)

    def write(self, rows: DataFrame, parts: list[int], dimensions: dict[str, DataFrame], after: int) -> None:
        """Give the listed parts and dimensions new contents, all at once; the rest keeps its files."""
        folder = self.folder(version := f"v-{uuid.uuid4().hex[:12]}")
        placed = rows.select(*st.FACT_COLUMNS).withColumn("part", self.part(F.col("Process_Code")))
        placed.repartition("part").sortWithinPartitions("part", "Year").write.partitionBy("part").parquet(f"{folder}/{preset.FACT_TABLE}")
        for name, members in dimensions.items():
            members.write.parquet(f"{folder}/{name}")
        self.commit(version, [*(self.part_names()[p] for p in parts), *dimensions], after)

    def save(self, star: SavedStar) -> None:
        """Take over a star as it is."""
        dimensions = dict(zip(DIMENSIONS, (star.units, star.modalities, star.statuses), strict=True))
        layout = star.fact.select(*st.FACT_COLUMNS).limit(0)
        self.write(star.fact, list(range(self.parts)), dimensions | {"layout": layout}, self.last_commit())

    def repair(self, staging: DataFrame) -> DataFrame:
        """Make the fact hold what ``staging`` gives, and report each year's rows.

        Equal saved and current rows are paired off one to one; a paired row keeps its ID and keys. Of
        more saved copies than current ones, those with the least IDs stay. Added rows get new IDs, and
        members that a dimension lacks get new keys. Repairing again changes nothing.
        """
        base, saved = self.last_commit(), self.read()
        named = fact_with_names(saved)
        columns = [c for c in named.columns if c != "Fact_ID"]
        same = F.struct(*columns).alias("row")  # nulls inside a struct compare as equal
        current = _named(staging).select(*[F.col(c).cast(named.schema[c].dataType).alias(c) for c in columns])
        counted = named.select(same, F.lit(1).alias("saved"), F.lit(0).alias("current"))
        counted = counted.unionByName(current.select(same, F.lit(0).alias("saved"), F.lit(1).alias("current")))
        differing = materialize(counted.groupBy("row").agg(F.sum("saved").alias("saved"), F.sum("current").alias("current")).where("saved <> current"))

        touched = sorted(r[0] for r in differing.select(self.part(F.col("row.Process_Code"))).distinct().collect())
        report = materialize(self._report(saved.fact, differing))
        if touched:
            self._exchange(saved, touched, differing, staging, base)
        return report

    def _report(self, saved: DataFrame, differing: DataFrame) -> DataFrame:
        removed, added = (F.greatest(F.lit(0), F.col(a) - F.col(b)) for a, b in (("saved", "current"), ("current", "saved")))
        rows = saved.select("Year", F.lit(1).alias("kept"), F.lit(0).alias("removed"), F.lit(0).alias("added"))
        rows = rows.union(differing.select("row.Year", -removed, removed, added))
        return rows.groupBy("Year").agg(*[F.sum(c).cast("bigint").alias(f"{c}_rows") for c in ("kept", "removed", "added")])

    def _exchange(self, saved: SavedStar, touched: list[int], differing: DataFrame, staging: DataFrame, base: int) -> None:
        used = saved.fact.agg(*map(F.max, [*_KEYS, "Fact_ID"])).first()
        found, dimensions = st.dimensions(staging), {}
        added = differing.where("current > saved").select("row.*", F.explode(F.expr("sequence(1, current - saved)")).alias("copy"))
        before, members = (saved.units, saved.modalities, saved.statuses), (found.units, found.modalities, found.statuses)
        for name, key, old, new, greatest in zip(DIMENSIONS, _KEYS, before, members, used, strict=False):
            dimensions[name], keys = extended(old, new, key, greatest)
            added = added.join(keys, [c for c in keys.columns if c != key])
        added = added.withColumn("Fact_ID", F.lit((used["max(Fact_ID)"] or 0) + 1) + F.monotonically_increasing_id())

        here = self.read(touched)
        named = fact_with_names(here)
        surplus = named.select("Fact_ID", F.struct(*[c for c in named.columns if c != "Fact_ID"]).alias("row")).join(differing.where("saved > current"), "row")
        place = F.row_number().over(Window.partitionBy("row").orderBy("Fact_ID"))
        gone = surplus.withColumn("place", place).where("place > current").select("Fact_ID")
        kept = here.fact.join(gone, "Fact_ID", "left_anti")
        self.write(kept.select(*st.FACT_COLUMNS).unionByName(added.select(*st.FACT_COLUMNS)), touched, dimensions, base)


def warehouse_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved warehouse fact brought in line with the current extract: per year, rows kept, removed and added."""
    star = PartedStar(spark, fresh_path(spark, "repaired_star"))
    star.save(SavedStar(*(dim(spark, data_dir, t) for t in ("wh_unit", "wh_modality", "wh_status")), fact(spark, data_dir)))
    return star.repair(to_staging(clean_records(read_raw(spark, data_dir))))
