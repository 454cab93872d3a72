"""Star schema from staging: three dimensions, key guards and the fact.

Each natural key is normalised once, by one function used on both sides of every join, so a
null or empty exception type maps to the placeholder in the dimension and in the fact alike
and no staging row is lost to a mismatch. Dimensions have one row per distinct natural
value; Spark broadcasts them into the fact joins as long as their size in bytes allows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import preset
from .keys import materialize, number_rows


class UnmappedKeyError(RuntimeError):
    """Staging holds natural keys that have no dimension row."""

    def __init__(self, number: int, message: str):
        super().__init__(f"{number}: {message}")
        self.number = number


UNIT_ERROR = 50001
MODALITY_ERROR = 50002
STATUS_ERROR = 50003


def modality_name(col: Column) -> Column:
    """Normalised modality: '' or null read as the placeholder."""
    return F.coalesce(F.nullif(col, F.lit("")), F.lit(preset.UNSPECIFIED))


def exception_type(col: Column) -> Column:
    """Normalised exception type: '' or null read as the placeholder."""
    return F.coalesce(F.nullif(col, F.lit("")), F.lit(preset.UNSPECIFIED))


def status_name(col: Column) -> Column:
    """Normalised status: null read as the unknown-status placeholder ('' is kept)."""
    return F.coalesce(col, F.lit(preset.UNKNOWN_STATUS))


def as_written(col: Column) -> Column:
    """Texts are the same only if every character is."""
    return col


def case_blind(col: Column) -> Column:
    """Texts are the same if they differ only in letter case and trailing spaces."""
    return F.lower(F.rtrim(col))


def unit_dimension(staging: DataFrame) -> DataFrame:
    """One row per non-null unit code; its name is the greatest of its names in binary order
    after null becomes the placeholder, cut to 500 characters. Keys number codes in order."""
    names = (
        staging.where(F.col(preset.UNIT_CODE).isNotNull())
        .groupBy(F.col(preset.UNIT_CODE).alias("Unit_Code"))
        .agg(F.max(F.coalesce(F.col(preset.UNIT_NAME), F.lit(preset.UNSPECIFIED))).alias("Unit_Name"))
        .select("Unit_Code", F.substring("Unit_Name", 1, preset.UNIT_NAME_MAX_CHARS).alias("Unit_Name"))
    )
    return number_rows(names, ["Unit_Code"], "Unit_Key", key_type="int").select("Unit_Key", "Unit_Code", "Unit_Name")


def modality_dimension(staging: DataFrame) -> DataFrame:
    """One row per distinct normalised (modality, exception type) pair."""
    pairs = staging.select(
        modality_name(F.col(preset.MODALITY)).alias("Modality_Name"),
        exception_type(F.col(preset.EXCEPTION_TYPE)).alias("Exception_Type"),
    ).distinct()
    return number_rows(pairs, ["Modality_Name", "Exception_Type"], "Modality_Key", key_type="int").select(
        "Modality_Key", "Modality_Name", "Exception_Type"
    )


def status_dimension(staging: DataFrame) -> DataFrame:
    """One row per distinct normalised status."""
    names = staging.select(status_name(F.col(preset.STATUS)).alias("Status_Name")).distinct()
    return number_rows(names, ["Status_Name"], "Status_Key", key_type="int").select("Status_Key", "Status_Name")


def unmapped_units(staging: DataFrame, units: DataFrame) -> DataFrame:
    """Staging rows whose unit code has no dimension row (a null code never matches)."""
    keys = units.select(F.col("Unit_Code").alias("_code"))
    return staging.join(keys, staging[preset.UNIT_CODE] == keys["_code"], "left_anti")


def unmapped_modalities(staging: DataFrame, modalities: DataFrame) -> DataFrame:
    """Staging rows whose normalised (modality, exception type) has no dimension row."""
    keys = modalities.select(F.col("Modality_Name").alias("_m"), F.col("Exception_Type").alias("_e"))
    cond = (modality_name(staging[preset.MODALITY]) == keys["_m"]) & (exception_type(staging[preset.EXCEPTION_TYPE]) == keys["_e"])
    return staging.join(keys, cond, "left_anti")


def unmapped_statuses(staging: DataFrame, statuses: DataFrame) -> DataFrame:
    """Staging rows whose normalised status has no dimension row."""
    keys = statuses.select(F.col("Status_Name").alias("_s"))
    return staging.join(keys, status_name(staging[preset.STATUS]) == keys["_s"], "left_anti")


FACT_COLUMNS = [
    "Fact_ID",
    "Process_Code",
    "Unit_Key",
    "Modality_Key",
    "Status_Key",
    "Publication_Date",
    "Currency",
    "Estimated_Amount",
    *preset.FACT_FLAGS,
    "Process_Object",
    "Year",
    "Month",
    "Quarter",
]


def fact_rows(staging: DataFrame, dims: "Dimensions", same: Callable[[Column], Column] = as_written) -> DataFrame:
    """Fact rows without their ID: staging rows with a unit code and a process code, natural
    keys swapped for surrogate keys through three equi-joins. Texts are compared as ``same`` makes them."""
    s = staging.where(F.col(preset.UNIT_CODE).isNotNull() & F.col(preset.CODE).isNotNull())
    u = dims.units.select(F.col("Unit_Code").alias("_uc"), "Unit_Key")
    m = dims.modalities.select(F.col("Modality_Name").alias("_mn"), F.col("Exception_Type").alias("_et"), "Modality_Key")
    st = dims.statuses.select(F.col("Status_Name").alias("_sn"), "Status_Key")
    joined = (
        s.join(u, s[preset.UNIT_CODE] == u["_uc"], "inner")
        .join(m, (same(modality_name(s[preset.MODALITY])) == same(m["_mn"])) & (same(exception_type(s[preset.EXCEPTION_TYPE])) == same(m["_et"])), "inner")
        .join(st, same(status_name(s[preset.STATUS])) == same(st["_sn"]), "inner")
    )
    return joined.select(
        F.col(preset.CODE).alias("Process_Code"),
        "Unit_Key",
        "Modality_Key",
        "Status_Key",
        F.col(preset.PUBLISHED).alias("Publication_Date"),
        F.col(preset.CURRENCY).alias("Currency"),
        F.col(preset.AMOUNT).alias("Estimated_Amount"),
        *[F.col(src).alias(dst) for dst, src in preset.FACT_FLAGS.items()],
        F.col(preset.OBJECT).alias("Process_Object"),
        F.col("YEAR").alias("Year"),
        F.col("MONTH").alias("Month"),
        F.col("QUARTER").alias("Quarter"),
    )


def fact_table(staging: DataFrame, dims: "Dimensions", dense_ids: bool = False, same: Callable[[Column], Column] = as_written) -> DataFrame:
    """The fact with its IDs.

    With ``dense_ids`` the IDs run 1..n in (process code, other columns) order, the same on
    every rerun; that costs one range shuffle and one materialisation of the fact. Without,
    each ID is the row's partition and position in the staging scan: unique, and the same
    when a lost task recomputes it, with no shuffle, but with gaps and tied to the staging
    files.
    """
    rows = fact_rows(staging, dims, same)
    if not dense_ids:
        return rows.withColumn("Fact_ID", F.monotonically_increasing_id()).select(*FACT_COLUMNS)
    order = [c for c in FACT_COLUMNS if c != "Fact_ID"]
    return number_rows(rows, order, "Fact_ID").select(*FACT_COLUMNS)


@dataclass
class Dimensions:
    """The three dimensions with their keys."""

    units: DataFrame
    modalities: DataFrame
    statuses: DataFrame


def dimensions(staging: DataFrame, same: Callable[[Column], Column] = as_written) -> Dimensions:
    """All three dimensions from one pass over staging, numbered together and written once.

    Each staging row contributes its natural values tagged by dimension; one grouped
    aggregation (partial, before the shuffle) yields the distinct modality pairs and
    statuses and each unit code's greatest name. The members are numbered in one order, first by
    dimension, so each dimension's keys are its numbers from its first one on. Texts that ``same``
    makes equal are one member, shown as the greatest of them.
    """
    code = F.col(preset.UNIT_CODE)
    no_text, no_code = F.lit(None).cast("string"), F.lit(None).cast("int")

    def member(dim: str, code: Column, k1: Column, k2: Column, v: Column) -> Column:
        return F.struct(F.lit(dim).alias("dim"), code.alias("code"), k1.alias("k1"), k2.alias("k2"), v.alias("v"))

    unit_name = F.coalesce(F.col(preset.UNIT_NAME), F.lit(preset.UNSPECIFIED))
    pair = modality_name(F.col(preset.MODALITY)), exception_type(F.col(preset.EXCEPTION_TYPE))
    tagged = F.array(
        F.when(code.isNotNull(), member("unit", code, no_text, no_text, unit_name)),
        member("modality", no_code, *pair, no_text),
        member("status", no_code, status_name(F.col(preset.STATUS)), no_text, no_text),
    )
    found = staging.select(F.explode(tagged).alias("t")).where(F.col("t").isNotNull()).select("t.*")
    order = ["dim", "code", "same1", "same2"]
    keyed = found.withColumns({"same1": same(F.col("k1")), "same2": same(F.col("k2"))})
    grouped = keyed.groupBy(*order).agg(F.max("v").alias("v"), F.max(F.struct("k1", "k2")).alias("shown"))
    members = materialize(number_rows(grouped.select(*order, "v", "shown.*"), order, "n"))
    first = {r.dim: r.first for r in members.groupBy("dim").agg(F.min("n").alias("first")).collect()}

    def of(dim: str, key: str, *columns: Column) -> DataFrame:
        number = (F.col("n") - F.lit(first.get(dim, 1)) + 1).cast("int")
        return members.where(F.col("dim") == dim).select(number.alias(key), *columns)

    unit = F.col("code").alias("Unit_Code"), F.substring("v", 1, preset.UNIT_NAME_MAX_CHARS).alias("Unit_Name")
    return Dimensions(
        of("unit", "Unit_Key", *unit),
        of("modality", "Modality_Key", F.col("k1").alias("Modality_Name"), F.col("k2").alias("Exception_Type")),
        of("status", "Status_Key", F.col("k1").alias("Status_Name")),
    )


@dataclass
class Star:
    units: DataFrame
    modalities: DataFrame
    statuses: DataFrame
    fact: DataFrame
    dims: Dimensions


@dataclass
class GuardReport:
    """Staging rows that can't become fact rows, by cause; a row may have several."""

    unmapped_units: int
    unmapped_modalities: int
    unmapped_statuses: int
    missing_codes: int
    staging_rows: int
    left_out: int

    @property
    def clean(self) -> bool:
        return not self.left_out


#: Why a staging row can't become a fact row; a row may have several causes.
CAUSES = ["unmapped_units", "unmapped_modalities", "unmapped_statuses", "missing_codes"]


def with_causes(staging: DataFrame, dims: Dimensions, same: Callable[[Column], Column] = as_written) -> DataFrame:
    """Staging rows with one boolean per cause that keeps them out of the fact."""
    uk = dims.units.select(F.col("Unit_Code").alias("_uc"), F.lit(True).alias("_u"))
    mk = dims.modalities.select(same(F.col("Modality_Name")).alias("_mn"), same(F.col("Exception_Type")).alias("_et"), F.lit(True).alias("_m"))
    sk = dims.statuses.select(same(F.col("Status_Name")).alias("_sn"), F.lit(True).alias("_s"))
    j = (
        staging.join(uk, staging[preset.UNIT_CODE] == uk["_uc"], "left")
        .join(mk, (same(modality_name(staging[preset.MODALITY])) == mk["_mn"]) & (same(exception_type(staging[preset.EXCEPTION_TYPE])) == mk["_et"]), "left")
        .join(sk, same(status_name(staging[preset.STATUS])) == sk["_sn"], "left")
    )
    found = [F.col("_u").isNull(), F.col("_m").isNull(), F.col("_s").isNull(), F.col(preset.CODE).isNull()]
    return j.select(*staging.columns, *[c.alias(name) for name, c in zip(CAUSES, found, strict=True)])


def cause_counts() -> list[Column]:
    """What a guard report counts over rows with causes."""
    any_cause = F.exists(F.array(*CAUSES), lambda c: c)
    return [*[F.count_if(c).alias(c) for c in CAUSES], F.count(F.lit(1)).alias("staging_rows"), F.count_if(any_cause).alias("left_out")]


def guard(staging: DataFrame, dims: Dimensions, same: Callable[[Column], Column] = as_written) -> GuardReport:
    """Count the staging rows that have no process code or that a dimension can't map, in one pass."""
    return GuardReport(*map(int, with_causes(staging, dims, same).agg(*cause_counts()).first()))


def left_out_rows(checked: DataFrame) -> DataFrame:
    """Of rows with causes, those that have one, with their causes as a list."""
    named = F.array_compact(F.array(*[F.when(F.col(c), F.lit(c)) for c in CAUSES]))
    return checked.withColumn("causes", named).where(F.size("causes") > 0).drop(*CAUSES)


def require_mapped(report: GuardReport) -> None:
    """Refuse the load if a dimension can't map every row; the first such dimension gives the number."""
    counts = {"unit": report.unmapped_units, "modality": report.unmapped_modalities, "status": report.unmapped_statuses}
    failed = [number for number, rows in zip((UNIT_ERROR, MODALITY_ERROR, STATUS_ERROR), counts.values(), strict=True) if rows]
    if failed:
        found = ", ".join(f"{name} {rows}" for name, rows in counts.items())
        raise UnmappedKeyError(failed[0], f"no dimension row for some of {report.staging_rows} staging rows ({found})")


def build_star(staging: DataFrame, dense_ids: bool = False, same: Callable[[Column], Column] = as_written) -> Star:
    """The three dimensions and the fact (lazy, written once by the caller)."""
    dims = dimensions(staging, same)
    return Star(dims.units, dims.modalities, dims.statuses, fact_table(staging, dims, dense_ids, same), dims)
