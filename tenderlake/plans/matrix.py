"""The report's measures for every slice by year, modality and currency, totals included."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import preset
from ..operators.measures import AMOUNT, CODE, CURRENCY, FLAGS
from ..operators.profiling import null_safe_join
from ..operators.quantiles import exact_quantiles
from .warehouse_reports import dim, fact

AXES = {"by_year": "Year", "by_modality": "Modality_Name", "by_currency": CURRENCY}
COUNTS = ["small_business_count", "women_business_count", "green_purchase_count", "joint_purchase_count"]


def _slices(row: Column | None, axes: list[str]) -> list[Column]:
    """The slices that a row belongs to: one for each subset of the axes, other columns null."""
    value = lambda c: F.col(c) if row is None else row[c]
    out = []
    for chosen in product((True, False), repeat=len(axes)):
        marks = [F.lit(on).alias(a) for a, on in zip(axes, chosen, strict=True)]
        out.append(F.struct(*marks, *[F.when(F.lit(on), value(AXES[a])).alias(AXES[a]) for a, on in zip(axes, chosen, strict=True)]))
    return out


def measure_matrix(rows: DataFrame) -> DataFrame:
    """All measures for each of the eight subsets of year, modality and currency.

    ``rows`` are fact rows with their ``Modality_Name``. Rows are first reduced to what each process
    has per year, modality and currency. A process then names every slice that it counts in, once, so
    only counts per slice are moved, not eight copies of the rows. Amounts and the number of
    base-currency processes carry their own filter on the currency, which replaces the slice's.
    """
    is_base = F.coalesce(F.col(CURRENCY) == preset.BASE_CURRENCY, F.lit(False))
    flags = [F.max(F.coalesce(F.col(f), F.lit(False))).alias(f) for f in FLAGS]
    reduced = rows.groupBy(CODE, *AXES.values()).agg(*flags)
    held = reduced.groupBy(CODE).agg(F.collect_list(F.struct(*AXES.values(), *FLAGS)).alias("held"))

    def counted(name: str, keep, axes: list[str]) -> Column:
        """The distinct slices of the kept parts, each named for what counts there."""
        named = lambda r: F.array(*[F.struct(F.lit(name).alias("what"), s.alias("slice")) for s in _slices(r, axes)])
        return F.array_distinct(F.flatten(F.transform(F.filter("held", keep), named)))

    axes = list(AXES)
    flagged = lambda f: lambda r: r[f]
    kinds = [counted("process_count", lambda r: F.lit(True), axes), *[counted(n, flagged(f), axes) for n, f in zip(COUNTS, FLAGS, strict=True)]]
    has_code = F.col(CODE).isNotNull()
    entries = held.select(has_code.alias("is_process"), F.explode(F.concat(*kinds)).alias("e")).select("is_process", "e.what", "e.slice.*")
    counts = entries.groupBy(*axes, *AXES.values()).agg(*[F.count_if(F.col("is_process") & (F.col("what") == n)).alias(n) for n in ["process_count", *COUNTS]])

    own = axes[:2]
    keys = [*own, *[AXES[a] for a in own]]
    in_base = held.where(has_code).select(F.explode(counted("base", lambda r: F.coalesce(r[CURRENCY] == preset.BASE_CURRENCY, F.lit(False)), own)).alias("e")).select("e.slice.*")
    base = in_base.groupBy(*keys).agg(F.count(F.lit(1)).alias("base_processes"))
    money = rows.where(is_base & F.col(AMOUNT).isNotNull()).select(F.explode(F.array(*_slices(None, own))).alias("s"), AMOUNT).select("s.*", AMOUNT)
    totals = money.groupBy(*keys).agg(F.sum(AMOUNT).cast("decimal(38,2)").alias("total_amount"), F.count(F.lit(1)).alias("n"))
    median = exact_quantiles(money, keys, AMOUNT, [0.5], ["median_amount"])

    joined = counts
    for part in (base, totals, median):
        joined = null_safe_join(joined, part, keys)
    share = lambda part: F.try_divide(F.coalesce(F.col(part), F.lit(0)).cast("double"), F.col("process_count"))
    return joined.select(
        *axes,
        *AXES.values(),
        "process_count",
        "total_amount",
        F.try_divide(F.col("total_amount").cast("double"), F.col("n")).alias("average_amount"),
        "median_amount",
        share("base_processes").alias("base_currency_share"),
        share("small_business_count").alias("small_business_share"),
        *COUNTS,
    )


def report_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's measures over the saved fact for every slice by year, modality and currency."""
    names = dim(spark, data_dir, "wh_modality").select(F.col("Modality_Key").alias("_key"), "Modality_Name")
    rows = fact(spark, data_dir)
    return measure_matrix(rows.join(names, rows["Modality_Key"] == names["_key"], "left"))
