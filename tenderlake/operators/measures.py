"""Report measures over the procurement fact, evaluable under any grouping and filter.

A measure is a named aggregate: distinct processes, the base-currency total, mean and
median, the base-currency share and the policy-flag process counts. Distinct counts are
computed in two levels — first one row per (group, process code), then per group — so a
process on many rows counts once, no row is copied per distinct count, and duplicates are
collapsed map-side before the shuffle.

A measure may carry its own filter on a column (currency = base); such a filter replaces a
report filter on the same column, so those parts are aggregated without the report filter
and joined back per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import preset
from .profiling import null_safe_join
from .quantiles import exact_quantiles

CODE = "Process_Code"
CURRENCY = "Currency"
AMOUNT = "Estimated_Amount"
FLAGS = list(preset.FACT_FLAGS)


def per_process(fact: DataFrame, by: Sequence[str], base: str = preset.BASE_CURRENCY, extra: Sequence = ()) -> DataFrame:
    """One row per (group, process code) with its rows, base-currency parts and flags, plus
    any ``extra`` aggregates computed in the same pass."""
    is_base = F.coalesce(F.col(CURRENCY) == base, F.lit(False))
    return fact.groupBy(*by, CODE).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(is_base).alias("_any_base"),
        F.sum(F.when(is_base, F.col(AMOUNT))).alias("_base_sum"),
        F.count(F.when(is_base, F.col(AMOUNT))).alias("_base_n"),
        *[F.max(F.coalesce(F.col(f), F.lit(False))).alias(f"_any_{f}") for f in FLAGS],
        *extra,
    )


def measures(fact: DataFrame, by: Sequence[str], base: str = preset.BASE_CURRENCY, with_median: bool = True) -> DataFrame:
    """All measures per group of ``by`` (no grouping gives one row, even over no rows).

    Columns: process_count, row_count, total_amount (decimal(38,2)), average_amount,
    median_amount, base_processes, base_currency_share, small_business_count,
    women_business_count, green_purchase_count, joint_purchase_count, small_business_share.
    """
    by = list(by)
    pp = per_process(fact, by, base)
    has_code = F.col(CODE).isNotNull()
    agg = pp.groupBy(*by).agg(
        F.count_if(has_code).alias("process_count"),
        F.sum("_rows").cast("bigint").alias("row_count"),
        F.sum("_base_sum").cast("decimal(38,2)").alias("total_amount"),
        F.sum("_base_n").cast("bigint").alias("_base_n"),
        F.count_if(has_code & F.col("_any_base")).alias("base_processes"),
        *[F.count_if(has_code & F.col(f"_any_{f}")).alias(n) for f, n in zip(FLAGS, _FLAG_MEASURES)],
    )
    out = agg.select(
        *by,
        "process_count",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        "total_amount",
        F.try_divide(F.col("total_amount").cast("double"), F.col("_base_n")).alias("average_amount"),
        "base_processes",
        F.try_divide(F.col("base_processes").cast("double"), F.col("process_count")).alias("base_currency_share"),
        *_FLAG_MEASURES,
        F.try_divide(F.col("small_business_count").cast("double"), F.col("process_count")).alias("small_business_share"),
    )
    if not with_median:
        return out
    is_base = F.col(CURRENCY) == base
    med = exact_quantiles(fact.where(is_base), by, AMOUNT, [0.5], ["median_amount"])
    if by:
        return null_safe_join(out, med, by)
    return out.join(med, on=F.lit(True), how="left")


_FLAG_MEASURES = ["small_business_count", "women_business_count", "green_purchase_count", "joint_purchase_count"]


OWN_FILTER = ["total_amount", "average_amount", "median_amount", "base_processes"]


def report_measures(
    fact: DataFrame, by: Sequence[str], currency: str | None = None, base: str = preset.BASE_CURRENCY, with_median: bool = True
) -> DataFrame:
    """All measures per group of ``by`` in a report that is filtered or grouped by currency.

    The base-currency measures carry their own filter on the currency, which replaces the
    report's: they cover the group's base-currency rows whatever ``currency`` is, and the same
    ones for each currency if ``by`` holds it. All others follow the report. Groups without rows
    in the report's currency appear with 0 processes.
    """
    others = [c for c in by if c != CURRENCY]
    if currency is None and len(others) == len(by):
        return measures(fact, by, base, with_median)
    own = OWN_FILTER if with_median else [c for c in OWN_FILTER if c != "median_amount"]
    shown = fact if currency is None else fact.where(F.col(CURRENCY) == currency)
    followed = measures(shown, by, base, with_median=False).drop("total_amount", "average_amount", "base_processes", "base_currency_share")
    fixed = measures(fact, others, base, with_median).select(*others, *own)
    if CURRENCY in by:
        joined = null_safe_join(followed, fixed, others) if others else followed.join(fixed, on=F.lit(True), how="left")
    else:
        joined = null_safe_join(fixed, followed, others) if others else fixed.join(followed, on=F.lit(True), how="left")
    counts = ["process_count", "row_count", *_FLAG_MEASURES]
    share = F.when(F.col("process_count") > 0, F.col("base_processes") / F.col("process_count")).cast("double")
    filled = joined.withColumns({c: F.coalesce(c, F.lit(0)).cast("bigint") for c in counts})
    return filled.select(*by, *counts, *own, share.alias("base_currency_share"), "small_business_share")
